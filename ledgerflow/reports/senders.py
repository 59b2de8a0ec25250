"""Reports on senders and their transaction amounts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.models.segments import Segments, compute_sender_features
from ledgerflow.operators import (
    names,
    outliers,
    quantiles,
    sampling,
    sketches,
    summaries,
)
from ledgerflow.plans.warehouse import ActiveSenders
from ledgerflow.session import materialise_checkpoint, new_scratch_path
from ledgerflow.sources.snapshot import read_table


def sender_stats(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the mean, sample standard deviation, sum and count of each sender's amounts."""
    return summaries.sender_stats(read_table(spark, snapshot, "txn_rows"))


def merge_summaries(spark: SparkSession, snapshot: str) -> DataFrame:
    """Merge the results of all previous batches into one summary per sender."""
    merged = summaries.merge_summaries(read_table(spark, snapshot, "old_results"))
    return summaries.for_report(merged).withColumnRenamed("n_parts", "n_batches")


def compare_with_old_results(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report which senders were added, removed or changed since the previous results."""
    return summaries.compare_with_previous(
        read_table(spark, snapshot, "old_results"),
        read_table(spark, snapshot, "txn_rows"),
    )


def top_senders(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the top 100 senders by total amount, with their share of the grand total."""
    return summaries.top_senders(read_table(spark, snapshot, "txn_rows"))


def country_rollup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate by sender country and sender, with country subtotals and a grand total."""
    return summaries.country_rollup(read_table(spark, snapshot, "txn_rows"))


def sender_rolling_stats(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute statistics over a trailing 30-day window for each sender and booking date."""
    return summaries.compute_rolling_summaries(read_table(spark, snapshot, "txn_rows"))


def clipped_sender_stats(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute each sender's mean and standard deviation after up to ten sigma-clipping iterations."""
    return outliers.compute_sigma_clipped_stats(read_table(spark, snapshot, "txn_rows"))


def sender_amount_quartiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the exact minimum, quartiles and maximum of each sender's amounts."""
    return quantiles.compute_amount_quartiles(read_table(spark, snapshot, "txn_rows"))


def approx_sender_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each sender's amounts."""
    return quantiles.estimate_amount_quantiles(read_table(spark, snapshot, "txn_rows"))


def approx_heavy_senders(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find heavy hitters: senders that account for roughly 1% or more of all rows."""
    return sketches.find_frequent_senders(read_table(spark, snapshot, "txn_rows"))


def approx_distinct_senders(
    spark: SparkSession, snapshot: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct active senders per day, per month and overall from persisted daily sketches."""
    active_senders = ActiveSenders(
        spark, output or new_scratch_path(spark, "active-senders")
    )
    active_senders.load(read_table(spark, snapshot, "txn_rows"), batch_id=0)
    return active_senders.estimates()


def sender_audit_sample(spark: SparkSession, snapshot: str, seed: int = 0) -> DataFrame:
    """Sample five random transactions per sender for auditing summaries against the source files."""
    return sampling.draw_audit_sample(
        read_table(spark, snapshot, "txn_rows"), seed=seed
    )


def sender_name_variants(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find senders whose statistics are split across case, whitespace or Unicode name variants."""
    return names.find_name_variants(read_table(spark, snapshot, "txn_rows"))


def misspelt_sender_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Map each sender name to the canonical name of its cluster of misspellings."""
    return names.cluster_misspelt_names(read_table(spark, snapshot, "txn_rows"))


def sender_segments(
    spark: SparkSession, snapshot: str, output: str | None = None
) -> DataFrame:
    """Fit and save a five-segment model, then assign each sender to a segment."""
    features = materialise_checkpoint(
        compute_sender_features(read_table(spark, snapshot, "txn_rows"))
    )
    model = Segments.learn(features)
    model.save(spark, output or new_scratch_path(spark, "segments"))
    return model.assign(features)
