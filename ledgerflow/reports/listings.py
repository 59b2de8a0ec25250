"""Inbox and store reports based on file listings and ledgers."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerflow.models.failure_risk import FailureRisk, label_files
from ledgerflow.operators import audits, selection
from ledgerflow.session import new_scratch_path
from ledgerflow.sources.snapshot import read_ledger_entries, read_table


def filter_extensions(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the inbox files with a suffix that ingestion accepts."""
    return selection.filter_by_suffix(read_table(spark, snapshot, "inbox_files"))


def route_by_size(spark: SparkSession, snapshot: str) -> DataFrame:
    """Route each inbox file to whole-file or chunked ingestion based on its size."""
    inbox = read_table(spark, snapshot, "inbox_files")
    return inbox.select(
        "path", "length", selection.choose_ingest_route().alias("route")
    )


def unsent_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the accepted inbox files that have not been sent, with their ingestion routes."""
    return selection.unsent_files(
        route_by_size(spark, snapshot), read_ledger_entries(spark, snapshot)
    )


def assign_landing_names(spark: SparkSession, snapshot: str) -> DataFrame:
    """Assign the next available landing name to each unsent inbox file."""
    first_number = selection.get_next_landing_number(
        read_table(spark, snapshot, "store_objects")
    )
    return selection.assign_landing_names(unsent_files(spark, snapshot), first_number)


def resent_partial_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find partial uploads whose rows have been, or are about to be, resent."""
    return audits.resent_partial_files(
        read_table(spark, snapshot, "inbox_files"), read_ledger_entries(spark, snapshot)
    )


def inbox_folder_usage(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the file count, total bytes and unsent backlog of each inbox folder."""
    return audits.compute_folder_usage(
        read_table(spark, snapshot, "inbox_files"), read_ledger_entries(spark, snapshot)
    )


def excluded_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the combined entries of the processed and error ledgers."""
    return selection.get_exclusion_entries(read_ledger_entries(spark, snapshot))


def pending_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the landed files that are neither processed nor failed."""
    return selection.get_pending_files(
        read_table(spark, snapshot, "store_objects"),
        read_ledger_entries(spark, snapshot),
    )


def file_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the number of landed files in each state and the total pending bytes."""
    return selection.file_counts(
        read_table(spark, snapshot, "store_objects"),
        read_ledger_entries(spark, snapshot),
    )


def plan_pending_batches(
    spark: SparkSession, snapshot: str, batch_bytes: int = 10 * 2**20
) -> DataFrame:
    """Group pending files, oldest first, into batches of about `batch_bytes`."""
    return selection.plan_batches(pending_files(spark, snapshot), batch_bytes)


def landing_number_gaps(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find gaps in the landing number sequence, which indicate deleted files."""
    return audits.landing_number_gaps(
        read_table(spark, snapshot, "store_objects"),
        read_ledger_entries(spark, snapshot),
    )


def result_cleanup_list(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the auxiliary files in the results folder without deleting them."""
    return audits.find_auxiliary_result_files(
        read_table(spark, snapshot, "store_objects")
    )


def file_failure_risk(
    spark: SparkSession,
    snapshot: str,
    output: str | None = None,
    training_cutoff: datetime = datetime(2024, 5, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Train on files modified before `training_cutoff` and predict the failure probability of the rest."""
    labelled_files = label_files(
        read_table(spark, snapshot, "store_objects"),
        read_ledger_entries(spark, snapshot),
    )
    is_training = col("modification_time") < training_cutoff
    model = FailureRisk.learn(labelled_files.where(is_training))
    model.save(spark, output or new_scratch_path(spark, "failure-risk"))
    return model.score(labelled_files.where(~is_training)).select(
        "path", "failed", "risk"
    )
