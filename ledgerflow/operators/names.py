"""Normalization and fuzzy matching of sender names. String processing runs on distinct names only."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collate,
    concat,
    count,
    explode,
    floor,
    least,
    left,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    pandas_udf,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    substr,
    trim,
    xxhash64,
)
from pyspark.sql.types import StringType

from ledgerflow.functions.numbers import finite_or_null
from ledgerflow.operators.components import (
    find_connected_components,
    find_shared_memberships,
)
from ledgerflow.operators.skew import join_null_safe
from ledgerflow.operators.summaries import for_report
from ledgerflow.schemas import SENDER
from ledgerflow.session import materialise_checkpoint

# Patterns are built from segments of this many characters to avoid copying a long name per pattern.
_SEGMENT_LENGTH = 256


def find_name_variants(transactions: DataFrame) -> DataFrame:
    """Find senders with multiple spellings that differ only in case, spacing or Unicode form."""
    spellings = (
        transactions.where(trim(SENDER) != "")
        .groupBy(SENDER)
        .agg(
            count("*").alias("n_rows"),
            F.sum(finite_or_null(col("amount"))).alias("total"),
        )
    )
    normalized_name = regexp_replace(trim(_lower(_normalize_nfc(SENDER))), " +", " ")
    variants = (
        spellings.withColumn("normal_name", normalized_name)
        .groupBy("normal_name")
        .agg(
            _canonical_spelling().alias("main_spelling"),
            count("*").alias("n_spellings"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("total").alias("sum_amount"),
        )
    )
    return for_report(variants.where(col("n_spellings") > 1))


def cluster_misspelt_names(transactions: DataFrame) -> DataFrame:
    """Cluster names transitively by single-character edits and map each to its cluster's most frequent name."""
    counts = (
        transactions.dropna(subset=SENDER)
        .groupBy(SENDER)
        .agg(count("*").alias("n_rows"))
    )
    names = materialise_checkpoint(
        counts.withColumn("node", monotonically_increasing_id())
    )
    patterns = materialise_checkpoint(
        _generate_wildcard_patterns(
            names.select("node", _lower(col(SENDER)).alias("text"))
        )
    )
    roots = find_connected_components(
        find_shared_memberships(patterns, ["pattern_a", "pattern_b"])
    )

    members = names.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    clusters = members.groupBy("root").agg(
        _canonical_spelling().alias("main_name"),
        count("*").alias("group_size"),
        F.sum("n_rows").alias("group_rows"),
    )
    return join_null_safe(members, clusters, ["root"]).select(
        SENDER, "main_name", "group_size", "group_rows"
    )


def _generate_wildcard_patterns(names: DataFrame) -> DataFrame:
    """Generate 128-bit hashes of each `text` with a wildcard substituted or inserted at each position.

    Two strings are within edit distance 1 if and only if they share a pattern, so grouping finds every
    match without pairwise comparison. Text outside the wildcard's segment is represented by a running
    XOR of the other segments' hashes, which keeps the cost linear in string length.
    """
    text, segment_index, width, offset = map(col, ("text", "place", "width", "offset"))

    def split_into_segments(column: Column) -> Column:
        return regexp_extract_all(column, lit(f"(?s).{{0,{_SEGMENT_LENGTH}}}"), 0)

    def hash_other_segments(salt: str) -> Column:
        window = Window.partitionBy("node", "width")
        preceding_frame = (Window.unboundedPreceding, -1)
        prefix_hash, suffix_hash = (
            bit_xor(xxhash64(lit(salt), segment_index, segment)).over(
                window.orderBy(order).rowsBetween(*preceding_frame)
            )
            for segment, order in (("plain", segment_index), ("moved", -segment_index))
        )
        return xxhash64(lit(salt), segment_index, prefix_hash, suffix_hash).alias(
            f"outside_{salt}"
        )

    # When the wildcard replaces a character, the segments after it are shifted by one character.
    segment_pairs = arrays_zip(
        split_into_segments(text).alias("plain"),
        split_into_segments(substr(text, width + 1)).alias("moved"),
    )
    n_segments = floor((length(text) - width) / _SEGMENT_LENGTH).cast("int") + 1
    segments = (
        names.withColumn("width", explode(array(lit(0), lit(1))))
        .select(
            "node",
            "width",
            posexplode(F.slice(segment_pairs, 1, n_segments)).alias("place", "pair"),
        )
        .select("node", "width", "place", "pair.*")
        .withColumn("stretch", concat(left("plain", width), "moved"))
        .select("node", "width", "stretch", *map(hash_other_segments, "ab"))
    )
    last_offset = least(length("stretch") - width, lit(_SEGMENT_LENGTH - 1))
    segment_pattern = concat(
        left("stretch", offset), substr("stretch", offset + width + 1)
    )
    return segments.withColumn("offset", explode(sequence(lit(0), last_offset))).select(
        "node",
        *(
            xxhash64(f"outside_{salt}", offset, segment_pattern).alias(
                f"pattern_{salt}"
            )
            for salt in "ab"
        ),
    )


def _canonical_spelling() -> Column:
    return min_by(SENDER, struct(-col("n_rows"), SENDER))


def _lower(text: Column) -> Column:
    """Lowercase text using the Unicode root locale, regardless of the system locale."""
    return lower(collate(text, "UNICODE")).cast(StringType())


@pandas_udf(StringType())
def _normalize_nfc(texts: pd.Series) -> pd.Series:
    """Apply Unicode NFC normalization, which has no Spark built-in."""
    return texts.str.normalize("NFC")
