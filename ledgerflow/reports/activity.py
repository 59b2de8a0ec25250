"""Processing reports based on the activity log."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import activity, audits
from ledgerflow.plans.repair import rebuild_ledger
from ledgerflow.plans.store import Store
from ledgerflow.session import new_scratch_path
from ledgerflow.sources.snapshot import read_ledger_entries, read_table


def processing_latency(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the latency from file landing to processing, per landing day."""
    return activity.compute_daily_latency(_compute_handling_times(spark, snapshot))


def backlog_by_hour(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the hourly backlog in files and bytes, which helps to identify outages."""
    return activity.compute_hourly_backlog(_compute_handling_times(spark, snapshot))


def processing_runs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the size, failures and idle time of each processing run."""
    return activity.processing_runs(_read_log_outcomes(spark, snapshot))


def ledger_reconciliation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report discrepancies between the store's listing, the ledgers and the log."""
    return audits.reconcile(
        read_table(spark, snapshot, "store_objects"),
        read_ledger_entries(spark, snapshot),
        _read_log_outcomes(spark, snapshot),
    )


def rebuild_ledger_from_log(
    spark: SparkSession, snapshot: str, output: str | None = None
) -> DataFrame:
    """Rebuild the `output` store's ledgers from the log and return each file's latest outcome and history."""
    store = Store(spark, output or new_scratch_path(spark, "store"))
    return rebuild_ledger(store, read_table(spark, snapshot, "log_lines"))


def _read_log_outcomes(spark: SparkSession, snapshot: str) -> DataFrame:
    return activity.extract_log_outcomes(read_table(spark, snapshot, "log_lines"))


def _compute_handling_times(spark: SparkSession, snapshot: str) -> DataFrame:
    objects = read_table(spark, snapshot, "store_objects")
    return activity.compute_handling_times(objects, _read_log_outcomes(spark, snapshot))
