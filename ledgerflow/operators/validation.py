"""Validate files and records so that one invalid file cannot corrupt a batch.

A file is only known to be valid once all its records are read. To avoid a second scan, a single pass
aggregates statistics per file and sender, from which both validation results and summaries are derived.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    translate,
    when,
)

from ledgerflow.functions import csv_text
from ledgerflow.operators.projection import with_columns_evaluated_once
from ledgerflow.operators.records import (
    get_file_headers,
    is_standard_header,
    parse_records,
)
from ledgerflow.operators.skew import join_null_safe, broadcast_if_small
from ledgerflow.operators.summaries import build_summary_aggregates
from ledgerflow.schemas import ERROR, PROCESSED, SENDER, SUMMARY, TRANSACTION_COLUMNS


def tally_files(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the statistics for `file_verdicts` and summarise valid records, per file and `keys`."""
    return aggregate_parsed_records(parse_records(records), keys)


def aggregate_parsed_records(
    parsed_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate already parsed records as in `tally_files`. Only malformed records need their raw text."""
    return parsed_df.groupBy("path", *keys).agg(
        count("*").alias("n_records"),
        count("fault").alias("n_faults"),
        *_build_header_position_aggregates(),
        *build_summary_aggregates(when(col("fault").isNull(), col("amount"))),
    )


def file_verdicts(file_stats: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Return the validation result for each file: `header_ok`, `n_rows`, `n_bad` and `status`.

    The status is PROCESSED if the file has the standard header and no malformed data records,
    otherwise ERROR. Pass `files` to include files with no records.
    """
    header_ok = coalesce(F.min("header_pos") == F.min("first_pos"), lit(False))
    # Subtract the header, which is counted both as a record and as a parse error.
    n_malformed = when(header_ok, F.sum("n_faults") - 1)
    return _group_by_file(file_stats, files).agg(
        header_ok.alias("header_ok"),
        coalesce(F.sum("n_records") - 1, lit(0)).alias("n_rows"),
        n_malformed.alias("n_bad"),
        _build_status_column(n_malformed == 0),
    )


def summarise_files(
    file_stats: DataFrame, excluded_files: DataFrame | None = None
) -> DataFrame:
    """Return the summary per `path` and sender, omitting `excluded_files`."""
    valid_df = file_stats.where(col("n_records") > col("n_faults"))
    if excluded_files is not None:
        valid_df = _exclude_files(valid_df, excluded_files)
    return valid_df.select("path", *SUMMARY.names)


def get_transactions_excluding_files(
    parsed_df: DataFrame, excluded_files: DataFrame
) -> DataFrame:
    """Return valid parsed records with their `path`, omitting those from `excluded_files`."""
    return _exclude_files(
        parsed_df.where(col("fault").isNull()), excluded_files
    ).select("path", *TRANSACTION_COLUMNS)


def get_valid_transactions(records: DataFrame) -> DataFrame:
    """Return valid transactions, with their `path`, from files that have the standard header."""
    return get_transactions_excluding_files(
        parse_records(records), _validate_headers(records).where(~col("header_ok"))
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the data records rejected by `get_valid_transactions`, with their position and `reason`."""
    validated_df = join_null_safe(
        parse_records(records), broadcast_if_small(_validate_headers(records)), ["path"]
    )
    reason = when(col("header_ok"), col("fault")).otherwise("header")
    return validated_df.where(
        (col("line_pos") != col("first_pos")) & reason.isNotNull()
    ).select(
        "path", "line_pos", reason.alias("reason"), col("record").alias("record_text")
    )


def tally_by_column_name(records: DataFrame) -> DataFrame:
    """Compute statistics per file and sender, resolving the sender and amount columns by header name.

    `has_layout` is true if both names appear exactly once in the header, ignoring ASCII case. Other
    columns are ignored. The header counts as one malformed record because its amount field is not numeric.
    """
    lowercase_header = translate(
        "header", string.ascii_uppercase, string.ascii_lowercase
    )
    layouts = with_columns_evaluated_once(
        get_file_headers(records), names=csv_text.parse_fields(lowercase_header)
    ).select(
        "path",
        array_size("names").alias("n_fields"),
        _find_unique_column_index(SENDER).alias("sender_at"),
        _find_unique_column_index("amount").alias("amount_at"),
    )
    joined_df = join_null_safe(records, broadcast_if_small(layouts), ["path"])
    split_df = with_columns_evaluated_once(
        joined_df, fields=csv_text.split_fields(col("record"))
    )

    has_required_columns = col("sender_at").isNotNull() & col("amount_at").isNotNull()
    amount_text = csv_text.field_value(get("fields", "amount_at"))
    is_valid = (
        has_required_columns
        & (array_size("fields") == col("n_fields"))
        & (col("amount").isNotNull() | amount_text.isNull())
    )
    sender = csv_text.field_value(get("fields", "sender_at"))
    n_malformed = count("*") - count_if(is_valid)
    return (
        with_columns_evaluated_once(split_df, amount=csv_text.parse_number(amount_text))
        .groupBy("path", when(is_valid, sender).alias(SENDER))
        .agg(
            count("*").alias("n_records"),
            n_malformed.alias("n_faults"),
            F.min(has_required_columns).alias("has_layout"),
            *build_summary_aggregates(when(is_valid, col("amount"))),
        )
    )


def verdicts_by_column_name(
    file_stats: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """Derive each file's `status`, `n_rows` and, if valid, control totals from `tally_by_column_name`."""
    is_valid = F.min("has_layout") & (F.sum("n_faults") == 1)
    return _group_by_file(file_stats, files).agg(
        _build_status_column(is_valid),
        coalesce(F.sum("n_records") - 1, lit(0)).alias("n_rows"),
        when(is_valid, count(SENDER)).alias("n_senders"),
        when(is_valid, F.sum("sum_amount")).alias("sum_amount"),
    )


def _exclude_files(df: DataFrame, files: DataFrame) -> DataFrame:
    return join_null_safe(
        df, broadcast_if_small(files.select("path")), ["path"], "left_anti"
    )


def _group_by_file(file_stats: DataFrame, files: DataFrame | None) -> GroupedData:
    if files is not None:
        file_stats = file_stats.unionByName(
            files.select("path"), allowMissingColumns=True
        )
    return file_stats.groupBy("path")


def _build_status_column(is_valid: Column) -> Column:
    return when(is_valid, PROCESSED).otherwise(ERROR).alias("status")


def _build_header_position_aggregates() -> list[Column]:
    """Build aggregates for the positions of the first record and the first standard header.

    Positions are used because numeric values are fast to aggregate.
    """
    header_pos = when(is_standard_header(col("record")), col("line_pos"))
    return [F.min("line_pos").alias("first_pos"), F.min(header_pos).alias("header_pos")]


def _validate_headers(records: DataFrame) -> DataFrame:
    positions = records.groupBy("path").agg(*_build_header_position_aggregates())
    header_ok = col("first_pos").eqNullSafe(col("header_pos"))
    return positions.select("path", "first_pos", header_ok.alias("header_ok"))


def _find_unique_column_index(name: str) -> Column:
    is_unique = (
        array_size(F.filter("names", lambda header_name: header_name == name)) == 1
    )
    return when(is_unique, array_position("names", name).cast("int") - 1)
