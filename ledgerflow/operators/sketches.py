"""Estimate distinct sender counts and frequent senders using bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    trunc,
    xxhash64,
)

from ledgerflow.functions.times import utc_date
from ledgerflow.schemas import SENDER

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, for a standard error of 0.8 percent.
_REGISTER_BITS = 14

# Number of tasks that merge partial sketches before the final single-task merge.
_MERGE_TASKS = 256


def build_daily_sender_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the exact row count and a mergeable sketch of distinct senders per `booked_day`."""
    non_null_df = transactions.where(
        col(SENDER).isNotNull() & col("booked_at").isNotNull()
    )
    # Hash the sender first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(SENDER), _REGISTER_BITS)
    return non_null_df.groupBy(utc_date("booked_at").alias("booked_day")).agg(
        count("*").alias("n_rows"), sketch.alias("senders")
    )


def merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches from multiple batches into one sketch per day."""
    return sketches.groupBy("booked_day").agg(
        F.sum("n_rows").alias("n_rows"), hll_union_agg("senders").alias("senders")
    )


def estimate_distinct_senders(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into row counts and distinct sender estimates by day, month and overall."""
    merged_sketch = hll_union_agg("senders")
    # Force a merge with a self-union: an unmerged sketch's estimate depends on row order.
    aggregates = [
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        hll_sketch_estimate(hll_union(merged_sketch, merged_sketch)).alias(
            "approx_senders"
        ),
    ]
    periods = create_map(
        lit("day"), "booked_day", lit("month"), trunc("booked_day", "month")
    )
    period_sketches = sketches.select(
        "*", explode(periods).alias("grain", "period_start")
    )
    total_df = sketches.agg(*aggregates).withColumn("grain", lit("total"))
    return (
        period_sketches.groupBy("grain", "period_start")
        .agg(*aggregates)
        .unionByName(total_df, allowMissingColumns=True)
    )


def find_frequent_senders(
    transactions: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find frequent senders using an approximate top-k sketch, ignoring rows with a null sender.

    The result includes every sender with at least `min_share` of the rows and none with less than half
    that share. A frequent-items sketch with m counters has an error of at most 3.5 / m of the row
    count. It is sized for an error of `min_share` / 10, with the threshold midway between the two bounds.
    """
    n_counters = math.ceil(35 / min_share)
    n_candidates = math.ceil(2 / min_share)
    non_null_df = transactions.where(col(SENDER).isNotNull())
    partial_sketches = non_null_df.groupBy(spark_partition_id() % _MERGE_TASKS).agg(
        expr(f"approx_top_k_accumulate({SENDER}, {n_counters})").alias("sketch"),
        count("*").alias("n_rows"),
    )
    # Group by a constant so empty input yields no rows rather than an empty sketch, which Spark fails on.
    merged_df = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
        F.sum("n_rows").alias("total_rows"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {n_candidates})")
    estimates = merged_df.select(
        inline(top_k).alias(SENDER, "approx_rows"), "total_rows"
    )
    return estimates.where(col("approx_rows") >= 0.75 * min_share * col("total_rows"))
