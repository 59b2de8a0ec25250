"""Formatting and parsing of activity log lines: `<time> (utc) :: <filename> :: <message>`."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    substring,
    substring_index,
    translate,
)

from ledgerflow.functions.times import format_time, parse_time

_TIMESTAMP_WIDTH = len("yyyy-MM-dd HH:mm:ss")
_TIMESTAMP_SUFFIX = " (utc) :: "
_SEPARATOR = " :: "


def format_log_line(timestamp: Column, filename: Column, message: Column) -> Column:
    """Format a log line, replacing line breaks in the file name with spaces to prevent log injection."""
    safe_name = translate(filename, "\r\n", "  ")
    return concat(
        format_time(timestamp),
        lit(_TIMESTAMP_SUFFIX),
        safe_name,
        lit(_SEPARATOR),
        message,
    )


def parse_log_line(line: Column) -> dict[str, Column]:
    """Parse a log line into `ts`, `filename` and `message`; missing parts are null or empty.

    File names may contain the separator, so the name extends to the last separator.
    """
    filename_pattern = (
        rf"(?s)\A.{{{_TIMESTAMP_WIDTH}}}{re.escape(_TIMESTAMP_SUFFIX)}(.*){_SEPARATOR}"
    )
    return {
        "ts": parse_time(substring(line, 1, _TIMESTAMP_WIDTH)),
        "filename": regexp_extract(line, filename_pattern, 1),
        "message": substring_index(line, _SEPARATOR, -1),
    }
