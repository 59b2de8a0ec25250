"""Detect and deduplicate repeated transactions: exact duplicates and multiple versions of an ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from ledgerflow.functions.numbers import finite_or_null
from ledgerflow.operators.components import (
    find_connected_components,
    find_shared_memberships,
)
from ledgerflow.operators.skew import join_null_safe
from ledgerflow.operators.summaries import for_report
from ledgerflow.schemas import LANDED_TRANSACTION, SENDER, TRANSACTION_COLUMNS
from ledgerflow.session import materialise_checkpoint


def double_count_impact(transactions: DataFrame) -> DataFrame:
    """Compute the row count and total amount of exact duplicates for each affected sender.

    Rows with a null `txn_id` are never counted as duplicates.
    """
    distinct_df = transactions.groupBy(*TRANSACTION_COLUMNS).agg(
        count("*").alias("copies")
    )
    duplicate_count = when(col("txn_id").isNotNull(), col("copies") - 1).otherwise(0)
    amount = coalesce(finite_or_null(col("amount")), lit(0.0))
    impact_df = distinct_df.groupBy(SENDER).agg(
        F.sum("copies").alias("n_rows"),
        F.sum(duplicate_count).alias("n_extra"),
        F.sum(duplicate_count * amount).alias("extra_amount"),
        F.sum((col("copies") - duplicate_count) * amount).alias("clean_amount"),
    )
    return for_report(impact_df.where(col("n_extra") > 0))


def get_latest_versions(transactions: DataFrame) -> DataFrame:
    """Return the latest row per `txn_id` by `landed_at`, breaking ties by greatest path, then values.

    The ordering is total, so deduplicating subsets first, in any order, gives the same result.
    """
    version = struct("landed_at", "path", *TRANSACTION_COLUMNS[1:])
    latest_df = transactions.groupBy("txn_id").agg(F.max(version).alias("version"))
    return latest_df.select("txn_id", "version.*").select(*LANDED_TRANSACTION.names)


def overlapping_file_groups(transactions: DataFrame) -> DataFrame:
    """Group files that are connected by shared transaction IDs, directly or transitively."""
    file_txn_ids = transactions.select("txn_id", col("path").alias("node")).dropna()
    # Two files may share millions of IDs, so aggregate to a single edge per pair.
    edges = materialise_checkpoint(
        find_shared_memberships(file_txn_ids, ["txn_id"])
        .distinct()
        .groupBy("node", "hub")
        .count()
    )

    files = transactions.select(col("path").alias("node")).distinct()
    combined_df = files.unionByName(edges, allowMissingColumns=True).unionByName(
        find_connected_components(edges), allowMissingColumns=True
    )
    file_groups = combined_df.groupBy("node").agg(
        coalesce(F.min("root"), "node").alias("group_path"),
        coalesce(F.sum("count"), lit(0)).alias("n_shared_ids"),
    )
    group_sizes = file_groups.groupBy("group_path").agg(count("*").alias("group_size"))
    return join_null_safe(file_groups, group_sizes, ["group_path"]).select(
        col("node").alias("path"), "group_path", "group_size", "n_shared_ids"
    )
