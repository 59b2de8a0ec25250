"""UTC date and time expressions, computed from epoch seconds to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# The only timestamp format used in transaction files and the activity log: yyyy-MM-dd HH:mm:ss.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def truncate_to_second(timestamp: Column | str) -> Column:
    """Truncate the timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(timestamp))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, truncating both to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(period_number(timestamp, SECONDS_PER_HOUR), 24).cast("int")


def parse_time(text: Column) -> Column:
    """Parse a UTC `yyyy-MM-dd HH:mm:ss` timestamp; return null for other formats and invalid dates."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def format_time(timestamp: Column) -> Column:
    """Format the timestamp as UTC `yyyy-MM-dd HH:mm:ss`."""
    since_epoch = unix_seconds(timestamp).cast("interval second")
    return (expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch).cast("string")
