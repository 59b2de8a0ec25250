"""Header drift detection, column type inference and duplicate detection for delivered files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    lit,
    posexplode,
    sha2,
    size,
    substring,
    when,
    xxhash64,
)

from ledgerflow.functions import csv_text
from ledgerflow.functions.times import parse_time
from ledgerflow.operators.projection import with_columns_evaluated_once
from ledgerflow.operators.records import (
    get_file_headers,
    is_standard_header,
    with_record_numbers,
)
from ledgerflow.operators.skew import MAX_GROUP_ROWS, join_null_safe, broadcast_if_small
from ledgerflow.schemas import TRANSACTION_COLUMNS
from ledgerflow.session import materialise_checkpoint

# Candidate column types, narrowest first. Inference falls back to 'string' if none fits all values.
_TYPE_PARSERS = {
    "bigint": csv_text.parse_integer,
    "double": csv_text.parse_number,
    "timestamp": parse_time,
}


def header_drift(records: DataFrame) -> DataFrame:
    """Compare each distinct header with the standard header, and count its files and rows."""
    headers = (
        get_file_headers(records)
        .groupBy("header")
        .agg(count("*").alias("n_files"), F.sum("n_rows").alias("n_rows"))
    )
    column_names = coalesce(
        csv_text.parse_fields(col("header")), array().cast("array<string>")
    )
    n_missing = size(array_except(lit(list(TRANSACTION_COLUMNS)), "names"))
    n_extra = size("names") - size(
        F.filter("names", lambda name: name.isin(*TRANSACTION_COLUMNS))
    )
    drift_status = (
        when(is_standard_header(col("header")), "standard")
        .when(
            (n_missing == 0) & (size("names") == len(TRANSACTION_COLUMNS)), "reordered"
        )
        .otherwise("different")
    )
    return with_columns_evaluated_once(headers, names=column_names).select(
        "header",
        drift_status.alias("verdict"),
        "n_files",
        "n_rows",
        n_missing.alias("n_missing"),
        n_extra.alias("n_extra"),
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for each column of each file.

    Records with malformed quoting or a different field count from their header are skipped.
    """
    column_names = csv_text.parse_fields(col("header"))
    headers = materialise_checkpoint(
        get_file_headers(records).select(
            "path", "header_pos", column_names.alias("names")
        )
    )
    field_counts = headers.select(
        "path", "header_pos", array_size("names").alias("n_fields")
    )
    joined = join_null_safe(records, broadcast_if_small(field_counts), ["path"])
    cells = (
        with_columns_evaluated_once(joined, fields=csv_text.split_fields(col("record")))
        .where(col("line_pos") != col("header_pos"))
        .where(array_size("fields") == col("n_fields"))
        .select("path", posexplode("fields").alias("place", "field"))
    )
    value = col("value")
    # Numbers and timestamps start with a digit or sign, so this cheap check skips parsing most text.
    may_be_parseable = (value >= "+") & (value < ":")
    parse_counts = (
        count(when(may_be_parseable, parse(value))).alias(type_name)
        for type_name, parse in _TYPE_PARSERS.items()
    )
    counts = (
        with_columns_evaluated_once(cells, value=csv_text.field_value(col("field")))
        .where(value.isNotNull())
        .groupBy("path", "place")
        .agg(count("*").alias("n_values"), *parse_counts)
    )

    matching_types = (
        when(col(type_name) == col("n_values"), type_name)
        for type_name in _TYPE_PARSERS
    )
    columns = headers.select("path", posexplode("names").alias("place", "column_name"))
    return columns.join(counts, ["path", "place"], "left").select(
        "path",
        (col("place") + 1).alias("column_no"),
        "column_name",
        coalesce(*matching_types, lit("string")).alias("inferred_type"),
        coalesce("n_values", lit(0)).alias("n_values"),
    )


def duplicate_files(
    records: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Find files with identical records in the same order, each with its group's `first_path`.

    An order-independent fingerprint rules out nearly all files without shuffling records. Only the
    remaining candidates have their records numbered for an order-sensitive 192-bit fingerprint.
    """
    unordered_fingerprints = records.groupBy("path").agg(
        (count("*") - 1).alias("n_rows"),
        bit_xor(xxhash64("record")).alias("fingerprint"),
    )
    candidates = _keep_duplicate_groups(
        unordered_fingerprints.where(col("n_rows") > 0)
    ).select("path")
    candidate_records = join_null_safe(
        records, broadcast_if_small(candidates), ["path"], "left_semi"
    )

    digest = sha2(concat_ws(":", "record_no", "record"), 256)
    digest_words = (
        conv(substring("digest", start, 16), 16, -10).cast("long")
        for start in (1, 17, 33)
    )
    ordered_fingerprints = (
        with_columns_evaluated_once(
            with_record_numbers(
                materialise_checkpoint(candidate_records), max_group_rows
            ),
            digest=digest,
        )
        .groupBy("path", "n_rows")
        .agg(array(*map(bit_xor, digest_words)).alias("fingerprint"))
    )
    return _keep_duplicate_groups(ordered_fingerprints).select(
        "path", "first_path", "n_files", "n_rows"
    )


def _keep_duplicate_groups(files: DataFrame) -> DataFrame:
    keys = ["n_rows", "fingerprint"]
    groups = files.groupBy(*keys).agg(
        F.min("path").alias("first_path"), count("*").alias("n_files")
    )
    return join_null_safe(files, groups.where(col("n_files") > 1), keys)
