"""Parse text lines into typed transactions and serialise transactions as CSV records.

A records DataFrame has `path`, `line_pos` and `record` columns. It holds the non-blank lines of the
input files, with line endings and byte order marks (BOMs) removed. The first record of each file is
its header; the rest are data records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    get,
    lit,
    min_by,
    when,
)

from ledgerflow.functions import csv_text
from ledgerflow.functions.numbers import finite_or_null
from ledgerflow.functions.times import format_time, parse_time
from ledgerflow.operators.ordering import with_skew_split_row_offsets, with_row_offsets
from ledgerflow.operators.projection import with_columns_evaluated_once
from ledgerflow.operators.skew import MAX_GROUP_ROWS, join_null_safe, broadcast_if_small
from ledgerflow.schemas import TRANSACTION_COLUMNS
from ledgerflow.session import materialise_checkpoint

_STANDARD_HEADER_PATTERN = (
    r"\A" + ",".join(f'(?:{name}|"{name}")' for name in TRANSACTION_COLUMNS) + r"\z"
)

# Parsers for the non-string columns. Their order determines which parse error is reported.
_PARSERS = {
    "txn_id": csv_text.parse_integer,
    "amount": csv_text.parse_number,
    "booked_at": parse_time,
}


def lines_to_records(lines: DataFrame) -> DataFrame:
    """Convert raw lines (`path`, `line_pos`, `line_text`) to records."""
    return _assemble_records(
        lines, _get_file_metadata(lines).where("marked_pos IS NOT NULL")
    ).drop("n_lines")


def lines_to_numbered_records(
    lines: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Convert raw lines to numbered records.

    Equivalent to `lines_to_records` followed by `with_record_numbers`, but detects BOMs and large
    files in a single aggregation.
    """
    is_large_file = coalesce(col("n_lines") > max_group_rows, lit(False))
    file_metadata = materialise_checkpoint(
        _get_file_metadata(lines).where(col("marked_pos").isNotNull() | is_large_file)
    )
    records = _assemble_records(lines, file_metadata)
    skewed_df = (
        None
        if file_metadata.where(is_large_file).isEmpty()
        else records.where(is_large_file)
    )
    return _add_record_numbers(
        with_skew_split_row_offsets(
            records.where(~is_large_file), skewed_df, ["path"], "line_pos"
        )
    ).drop("n_lines")


def with_record_numbers(
    records: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Add `record_no` (0 for the header) and `n_rows` (the file's data record count)."""
    return _add_record_numbers(
        with_row_offsets(records, ["path"], "line_pos", max_group_rows)
    )


def _add_record_numbers(offsets: DataFrame) -> DataFrame:
    numbered_df = offsets.withColumnRenamed("rows_before", "record_no")
    return numbered_df.withColumn("n_rows", col("group_rows") - 1).drop("group_rows")


def _get_file_metadata(lines: DataFrame) -> DataFrame:
    """Return each file's line count (`n_lines`) and leading BOM position (`marked_pos`), if any.

    A BOM is only recognised at the start of a file.
    """
    first_pos = F.min("line_pos")
    first_bom_pos = F.min(
        when(col("line_text").startswith(csv_text.BYTE_ORDER_MARK), col("line_pos"))
    )
    return lines.groupBy("path").agg(
        count("*").alias("n_lines"),
        when(first_pos == first_bom_pos, first_pos).alias("marked_pos"),
    )


def _assemble_records(lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    joined_df = join_null_safe(
        lines, broadcast_if_small(file_metadata), ["path"], "left"
    )
    record = csv_text.line_to_record(
        col("line_text"), opens_file=col("line_pos") == col("marked_pos")
    )
    records = with_columns_evaluated_once(joined_df, record=record).select(
        "path", "line_pos", "record", "n_lines"
    )
    return records.where(~csv_text.is_blank(col("record")))


def get_file_headers(records: DataFrame) -> DataFrame:
    """Return each file's `header`, header position (`header_pos`) and data record count (`n_rows`)."""
    return records.groupBy("path").agg(
        min_by("record", "line_pos").alias("header"),
        F.min("line_pos").alias("header_pos"),
        (count("*") - 1).alias("n_rows"),
    )


def is_standard_header(record: Column) -> Column:
    """Check whether the fields exactly match the transaction column names, optionally quoted."""
    first_column = TRANSACTION_COLUMNS[0]
    has_header_prefix = record.startswith(first_column) | record.startswith(
        f'"{first_column}'
    )
    return has_header_prefix & record.rlike(_STANDARD_HEADER_PATTERN)


def parse_records(records: DataFrame) -> DataFrame:
    """Add the transaction columns, parsed by position, and `fault`, which is null for valid records.

    `fault` is 'fields' for malformed quoting or a wrong field count; otherwise it names the first
    column that fails to parse. Parsed values are undefined for malformed records. Headers get no
    special handling and are also flagged as malformed.
    """
    fields = {
        name: get("_fields", index) for index, name in enumerate(TRANSACTION_COLUMNS)
    }
    parse_error = when(~array_size("_fields").eqNullSafe(len(fields)), "fields")
    for name in _PARSERS:
        parse_error = parse_error.when(col(name).isNull() & (fields[name] != ""), name)

    split_df = with_columns_evaluated_once(
        records, _fields=csv_text.split_fields(col("record"))
    )
    parsed_df = with_columns_evaluated_once(
        split_df, **{name: parse(fields[name]) for name, parse in _PARSERS.items()}
    )
    columns = (
        name if name in _PARSERS else csv_text.field_value(field).alias(name)
        for name, field in fields.items()
    )
    return parsed_df.select(*records.columns, *columns, parse_error.alias("fault"))


def format_transaction_record() -> Column:
    """Serialise the transaction columns as a CSV record matching the standard header.

    The format is lossy: NaN, infinities and empty strings become null, and fractional seconds are dropped.
    """
    formatted_columns = {
        "txn_id": col("txn_id").cast("string"),
        "amount": finite_or_null(col("amount")).cast("string"),
        "booked_at": format_time(col("booked_at")),
    }
    return csv_text.join_fields(
        [formatted_columns.get(name, col(name)) for name in TRANSACTION_COLUMNS]
    )
