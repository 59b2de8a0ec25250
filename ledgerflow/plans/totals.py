"""Maintain a store's cumulative summary and keep the published result in sync with it.

The totals combine the imported history with the summary of each processed file that has not been
withdrawn. The merged totals are also persisted, so that runs can update them incrementally.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import LongType, StringType

from ledgerflow.operators.skew import join_null_safe
from ledgerflow.operators.summaries import merge_summaries
from ledgerflow.plans.store import Store
from ledgerflow.schemas import SENDER, SUMMARY, build_schema
from ledgerflow.sinks.batch_tables import Batch, Table

HISTORY = Table("history", SUMMARY)
FILE_SUMMARIES = Table(
    "file_summaries",
    build_schema(build_schema(path=StringType()), SUMMARY, batch_id=LongType()),
)
WITHDRAWN = Table("withdrawn", build_schema(path=StringType()))
SENDER_TOTALS = Table("sender_totals", SUMMARY)


def import_history(store: Store, batch_id: int) -> int:
    """Import previous results in batch `batch_id` unless already imported, and return the next free batch id.

    Reads `previous_results/` if it exists, otherwise the published result. The import is committed
    before anything is published, even when empty, so that later runs cannot mistake the store's own
    output for history. An unreadable result fails the import and is left unchanged.
    """
    if store.processing.last_change(HISTORY) is not None:
        return batch_id
    with store.processing.batch(batch_id) as batch:
        previous_results = _read_previous_results(store)
        if previous_results is None:
            batch.clear(HISTORY)
        else:
            batch.replace(HISTORY, merge_summaries(previous_results))
    return batch_id + 1


def refresh_totals(store: Store) -> None:
    """Republish the totals if they are missing history or summaries written by other jobs."""
    batch_id = store.processing.next_batch_id()
    tables = store.processing
    totals_batch_id = tables.last_change(SENDER_TOTALS)
    summaries_batch_id = tables.last_change(FILE_SUMMARIES)
    if totals_batch_id is not None or summaries_batch_id is not None:
        is_stale = totals_batch_id is None or (
            summaries_batch_id is not None and summaries_batch_id > totals_batch_id
        )
    elif tables.last_change(HISTORY) is None:
        is_stale = _read_previous_results(store) is not None
    else:
        is_stale = not tables.read(HISTORY).isEmpty()
    if is_stale:
        with tables.batch(import_history(store, batch_id)) as batch:
            publish_totals(
                store, batch, merge_summaries(read_cumulative_summaries(store))
            )


def publish_totals(store: Store, batch: Batch, totals: DataFrame) -> None:
    """Overwrite the cumulative summary with `totals` in an open batch and publish it."""
    batch.replace(SENDER_TOTALS, totals)
    store.publish_summary(batch.read(SENDER_TOTALS))


def read_cumulative_summaries(store: Store) -> DataFrame:
    """Union the stored totals (or the history, if newer) with unmerged, non-withdrawn file summaries."""
    totals_batch_id, history_batch_id = (
        store.processing.last_change(table) for table in (SENDER_TOTALS, HISTORY)
    )
    if totals_batch_id is None or (
        history_batch_id is not None and history_batch_id > totals_batch_id
    ):
        baseline = store.processing.read(HISTORY)
        unmerged_summaries = store.processing.read(FILE_SUMMARIES)
    else:
        baseline = store.processing.read(SENDER_TOTALS)
        unmerged_summaries = store.processing.read_since(
            FILE_SUMMARIES, totals_batch_id + 1
        )
    return baseline.union(
        exclude_withdrawn(store, unmerged_summaries).select(*SUMMARY.names)
    )


def exclude_withdrawn(store: Store, df: DataFrame) -> DataFrame:
    """Filter out rows whose `path` has been withdrawn."""
    return df.join(store.processing.read(WITHDRAWN), "path", "left_anti")


def read_summary_with_history(store: Store) -> DataFrame:
    """Return the published summary with `adopted_count`, each sender's amount count from imported history."""
    history_counts = store.processing.read(HISTORY).select(
        SENDER, col("count_amount").alias("adopted_count")
    )
    return join_null_safe(store.summary(), history_counts, [SENDER], "left").fillna(
        {"adopted_count": 0}
    )


def _read_previous_results(store: Store) -> DataFrame | None:
    if store.has_previous_results():
        return store.previous_results()
    has_summary_state = any(
        store.processing.last_change(table) is not None
        for table in (SENDER_TOTALS, FILE_SUMMARIES)
    )
    if has_summary_state or not store.has_summary():
        return None
    # Other writers encode a null sender as an empty string.
    return store.checked_summary().withColumn(SENDER, nullif(SENDER, lit("")))
