"""Column expressions for strict RFC 4180 parsing and formatting.

Spark's CSV reader repairs malformed quotes, accepts `NaN` or ` 12` as numbers and ignores errors in
columns that a query does not select. Validation must detect these errors, so it parses the raw text.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    concat,
    concat_ws,
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    transform,
    when,
)

from ledgerflow.functions.numbers import finite_or_null

BYTE_ORDER_MARK = "\ufeff"

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_PLAIN_NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
_SCIENTIFIC_NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?[eE]([+-]?[0-9]+)\z"


def line_to_record(line: Column, opens_file: Column) -> Column:
    """Strip the trailing carriage return and, on the first line of a file, the byte order mark."""
    has_bom = opens_file & line.startswith(BYTE_ORDER_MARK)
    return strip_carriage_return(when(has_bom, substr(line, lit(2))).otherwise(line))


def strip_carriage_return(line: Column) -> Column:
    """Strip one trailing carriage return. Operates on bytes because the line may not be valid UTF-8."""
    stripped = substring(line.cast("binary"), 1, octet_length(line) - 1).cast("string")
    return when(line.endswith("\r"), stripped).otherwise(line)


def record_to_line(
    record: Column, opens_file: Column, closes_record: Column | bool = True
) -> Column:
    """Serialise a record, or one line of a multiline record, so that it reads back unchanged."""
    bom = when(
        opens_file & record.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    return concat(
        bom, record, when(record.endswith("\r") & closes_record, "\r").otherwise("")
    )


def is_blank(record: Column) -> Column:
    """Check whether the text is empty or only spaces, and so does not count as a record."""
    return ltrim(record) == ""


def split_fields(record: Column, delimiter: str = ",") -> Column:
    """Split a record into fields and strip their outer quotes; return null if the quoting is malformed.

    Neither pattern backtracks, so matching takes linear time and constant stack depth for any field length.
    """
    sep = re.escape(_validate_delimiter(delimiter))
    quoted_field_pattern = rf'(?<![^{sep}])(?:"(?>[^"]*)")++(?![^{sep}])'
    has_valid_quotes = record.rlike(rf'\A(?>[^"]*)(?:{quoted_field_pattern}[^"]*)*+\z')
    field_pattern = rf'"?+((?<=")[^"]*(?:""[^"]*)*+|[^{sep}]*)"?{sep}'
    fields = regexp_extract_all(concat(record, lit(delimiter)), lit(field_pattern))
    return when(~record.contains('"'), split(record, sep)).when(
        has_valid_quotes, fields
    )


def field_value(field: Column) -> Column:
    """Unescape a field returned by `split_fields`; an empty field, quoted or not, becomes null."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def parse_fields(record: Column, delimiter: str = ",") -> Column:
    """Parse a record into unescaped field values; return null if the quoting is malformed."""
    return transform(split_fields(record, delimiter), field_value)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer; return null on overflow or any other text."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional integer exponent; return null for any other text."""
    is_plain = text.rlike(_PLAIN_NUMBER_PATTERN)
    number = text.try_cast("double")
    has_exponent = parse_integer(
        regexp_extract(text, _SCIENTIFIC_NUMBER_PATTERN, 1)
    ).isNotNull()
    # Fast path: nearly all amounts are too short to overflow, so they skip a second cast.
    return when(is_plain & (octet_length(text) < 300), number).when(
        is_plain | has_exponent, finite_or_null(number)
    )


def join_fields(values: Sequence[Column]) -> Column:
    """Join string values into a CSV record, quoting where needed; null becomes an empty field."""
    return concat_ws(",", *(_format_field(value, ",") for value in values))


def change_delimiter(record: Column, old_delimiter: str, new_delimiter: str) -> Column:
    """Rewrite a record with a new delimiter. Single-field and malformed records are left unchanged."""
    values = parse_fields(record, old_delimiter)
    fields = transform(
        values, lambda value: _format_field(value, _validate_delimiter(new_delimiter))
    )
    return when(array_size(values) > 1, array_join(fields, new_delimiter)).otherwise(
        record
    )


def _validate_delimiter(delimiter: str) -> str:
    if len(delimiter) != 1 or delimiter in '" \r\n':
        raise ValueError(f"{delimiter!r} cannot serve as a delimiter")
    return delimiter


def _format_field(value: Column, delimiter: str) -> Column:
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    needs_quotes = reduce(or_, (value.contains(char) for char in f'{delimiter}"\r\n'))
    return when(needs_quotes, quoted).otherwise(coalesce(value, lit("")))
