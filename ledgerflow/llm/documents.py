"""Shared text and document key expressions, and helpers for passing input columns through operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from ledgerflow.llm.tables import materialize_table
from ledgerflow.operators.ordering import with_row_offsets

# ASCII whitespace, matching the default delimiters of `bytes.split`.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_text(column: str = "text") -> Column:
    """Return the text column as a string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each whitespace run with a single space. The regex skips existing single spaces."""
    return regexp_replace(
        text, rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<!\x20))", " "
    )


def word_count(text: Column) -> Column:
    """Return the number of whitespace-delimited words as a long."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text, for use as a join or grouping key."""
    return unhex(sha2(text, 256))


def document_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids. Sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("no_id"),
        "doc_id",
        xxhash64(document_text()).alias("variant"),
    )


def pack_rows(
    rows: DataFrame, output_columns: Sequence[str], **columns: Column
) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns`.

    Input columns listed in `output_columns` are dropped (case-insensitive).
    """
    reserved_names = {name.lower() for name in output_columns}
    passthrough = [
        col(f"`{name.replace('`', '``')}`")
        for name in rows.columns
        if name.lower() not in reserved_names
    ]
    return rows.select(struct(*passthrough).alias("row"), *_alias_columns(columns))


def unpack_rows(rows: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Flatten the `row` struct back into the input columns and append the given columns."""
    return rows.select("row.*", *names, *_alias_columns(columns))


def with_duplicate_index(
    rows: DataFrame, key: str, is_duplicate: Column | None
) -> DataFrame:
    """Add `repeat`: a zero-based index per key for packed rows matching `is_duplicate`, otherwise 0.

    Only matching rows are shuffled, and large groups are spread across tasks. Rows are ordered by
    content so the result is deterministic. Pass None for `is_duplicate` if no rows need an index.
    """
    default_index = lit(0).cast("long")
    if is_duplicate is None:
        return rows.withColumn("repeat", default_index)
    is_duplicate = coalesce(is_duplicate, lit(False))
    sort_key = array(xxhash64(col("row").cast("string")), monotonically_increasing_id())
    duplicates = materialize_table(
        rows.where(is_duplicate).withColumn("repeat_order", sort_key)
    )
    indexed = with_row_offsets(duplicates, [key], "repeat_order")
    indexed = indexed.select(*rows.columns, col("rows_before").alias("repeat"))
    return (
        rows.where(~is_duplicate)
        .withColumn("repeat", default_index)
        .unionByName(indexed)
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
