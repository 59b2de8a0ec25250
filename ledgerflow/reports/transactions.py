"""Transaction-level and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.models.anomalies import SenderProfiles
from ledgerflow.operators import outliers, quality, repeats
from ledgerflow.schemas import SENDER
from ledgerflow.session import new_scratch_path
from ledgerflow.sources.snapshot import read_table


def amount_outliers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find transactions more than three standard deviations from their sender's mean amount."""
    return outliers.amount_outliers(read_table(spark, snapshot, "txn_rows"))


def transaction_anomaly_scores(
    spark: SparkSession, snapshot: str, output: str | None = None
) -> DataFrame:
    """Score each transaction by how far its amount, receiver and hour deviate from the sender's profile."""
    transactions = read_table(spark, snapshot, "txn_rows").select(
        "txn_id", SENDER, "amount", "account_receiver_name", "booked_at", "path"
    )
    profiles = SenderProfiles(spark, output or new_scratch_path(spark, "habits"))
    profiles.learn(transactions)
    return profiles.score(transactions, were_learned=True)


def column_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile each transaction column for nulls, distinct values, skew and long values."""
    return quality.column_profile(read_table(spark, snapshot, "txn_rows"))


def late_arrivals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count transactions that landed more than a day after booking, by landing date."""
    return quality.late_arrivals(read_table(spark, snapshot, "txn_rows"))


def double_count_impact(spark: SparkSession, snapshot: str) -> DataFrame:
    """Measure how much duplicate rows and resent files inflate each sender's total."""
    return repeats.double_count_impact(read_table(spark, snapshot, "txn_rows"))


def overlapping_file_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group landed files that share transactions and must therefore be reprocessed together."""
    return repeats.overlapping_file_groups(read_table(spark, snapshot, "txn_rows"))
