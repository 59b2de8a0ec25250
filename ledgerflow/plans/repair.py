"""Recovery jobs: quarantine invalid files, rebuild summaries and ledgers, and list obsolete files."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import LongType, StringType

from ledgerflow.locations import STAGING_PREFIX
from ledgerflow.operators import selection, validation
from ledgerflow.operators.activity import summarise_file_histories, extract_log_outcomes
from ledgerflow.operators.audits import find_auxiliary_result_files
from ledgerflow.operators.skew import join_null_safe, broadcast_if_small
from ledgerflow.operators.summaries import summarise
from ledgerflow.plans import totals
from ledgerflow.plans.process import ProcessSettings, validate_files
from ledgerflow.plans.store import (
    INGESTION_STATE,
    LEDGER,
    PROCESSING_STATE,
    REBUILT,
    Store,
)
from ledgerflow.plans.totals import FILE_SUMMARIES, HISTORY
from ledgerflow.schemas import ERROR, PROCESSED, SENDER, build_schema
from ledgerflow.session import materialise_checkpoint, run_concurrently
from ledgerflow.sinks.batch_tables import Table
from ledgerflow.sinks.results import SUPERSEDED_FOLDER
from ledgerflow.sources.listing import FileSet, list_files

QUARANTINE = Table(
    "quarantine",
    build_schema(
        path=StringType(),
        line_pos=LongType(),
        reason=StringType(),
        record_text=StringType(),
    ),
)


def quarantine_files(
    store: Store,
    settings: ProcessSettings = ProcessSettings(),
    listing: DataFrame | None = None,
) -> DataFrame:
    """Validate files regardless of ledger status and append new failures to the error ledger.

    Returns the validation result for every file. Valid files are not recorded, so they stay pending.
    """
    files = FileSet.of(store.root, store.landed_files() if listing is None else listing)
    file_stats = validation.tally_files(settings.records_of(files))
    validation_results = materialise_checkpoint(
        validation.file_verdicts(file_stats, files.files)
    )
    error_paths = selection.get_ledger_paths(store.ledger_entries("error"), "error")
    new_failures = materialise_checkpoint(
        validation_results.where(col("status") == ERROR).join(
            error_paths, "path", "left_anti"
        )
    )
    if not new_failures.isEmpty():
        with store.processing.batch() as batch:
            store.record(batch, new_failures)
    return validation_results


def store_rejected_records(store: Store, records: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with the rejected rows of `records` and return the table."""
    with store.processing.batch() as batch:
        batch.replace(
            QUARANTINE, validation.get_rejected_records(records).hint("rebalance")
        )
    return store.processing.read(QUARANTINE)


def list_failed_files(store: Store, listing: DataFrame | None = None) -> FileSet:
    """Return the files in the error ledger that are neither processed nor withdrawn."""
    listing = store.landed_files() if listing is None else listing
    entries = store.ledger_entries("processed", "error")
    return FileSet.of(
        store.root,
        totals.exclude_withdrawn(store, selection.get_failed_files(listing, entries)),
    )


def recover_failed_files(
    store: Store,
    settings: ProcessSettings = ProcessSettings(),
    listing: DataFrame | None = None,
) -> DataFrame:
    """Retry failed files with columns resolved by name, and process those that pass validation.

    Returns the validation result for every retried file. Summaries of the recovered files are written
    as a new batch, which the next cumulative run merges into the published totals.
    """
    batch_id = store.processing.next_batch_id()
    file_stats, validation_results = validate_files(
        list_failed_files(store, listing), replace(settings, by_column_name=True)
    )
    recovered = validation_results.where(col("status") == PROCESSED)
    if not recovered.isEmpty():
        summaries = validation.summarise_files(
            file_stats, validation_results.where(col("status") == ERROR)
        )
        with store.processing.batch(totals.import_history(store, batch_id)) as batch:
            run_concurrently(
                store.spark,
                lambda: batch.append(FILE_SUMMARIES, summaries),
                lambda: store.record(batch, recovered),
            )
    return validation_results


def rebuild_summary(store: Store, transactions: DataFrame, entries: DataFrame) -> None:
    """Rebuild and publish the summary from transactions whose `path` is in the processed ledger.

    It replaces previous results as the baseline for later runs. The ledgers are not modified.
    """
    processed_paths = broadcast_if_small(
        selection.get_ledger_paths(entries, "processed")
    )
    summaries = summarise(
        join_null_safe(transactions, processed_paths, ["path"], "left_semi"),
        ("path", SENDER),
    )
    with store.processing.batch() as batch:
        batch.clear(HISTORY)
        batch.replace(FILE_SUMMARIES, summaries)
    totals.refresh_totals(store)


def rebuild_summary_from_files(
    store: Store, settings: ProcessSettings = ProcessSettings()
) -> None:
    """Rebuild the summary like `rebuild_summary`, from landed files in the processed or error ledger.

    Each file is parsed using its own header and included if valid. Recovered files are recorded as
    processed to prevent double counting. Pending files stay pending.
    """
    batch_id = store.processing.next_batch_id()
    entries = store.ledger_entries("processed", "error")
    recorded_files = totals.exclude_withdrawn(
        store, store.landed_files().join(entries, "path", "left_semi")
    )
    files = FileSet.of(store.root, recorded_files)
    file_stats, validation_results = validate_files(
        files, replace(settings, by_column_name=True)
    )
    is_valid = col("status") == PROCESSED
    summaries = validation.summarise_files(
        file_stats, validation_results.where(~is_valid)
    )
    recovered = validation_results.where(is_valid).join(
        selection.get_ledger_paths(entries, "processed"), "path", "left_anti"
    )
    with store.processing.batch(batch_id) as batch:
        batch.clear(HISTORY)
        run_concurrently(
            store.spark,
            lambda: batch.replace(FILE_SUMMARIES, summaries),
            lambda: store.record(batch, recovered),
        )
    totals.refresh_totals(store)


def rebuild_ledger(store: Store, log_lines: DataFrame) -> DataFrame:
    """Overwrite the ledger table with each file's latest logged outcome and return the file histories.

    `log_lines` must have `line_text` and `line_no` (the write order). Any remaining text ledgers
    apply only to paths that are missing from the log.
    """
    histories = materialise_checkpoint(
        summarise_file_histories(extract_log_outcomes(log_lines))
    )
    with store.processing.batch() as batch:
        batch.replace(LEDGER, histories)
        batch.replace(REBUILT, histories)
    return histories


def list_cleanup_candidates(store: Store) -> DataFrame:
    """Return the `path` and `length` of files that are safe to delete while no job is running."""
    objects = materialise_checkpoint(list_files(store.spark, store.root))
    is_obsolete = col("path").startswith(STAGING_PREFIX) | col("path").startswith(
        f"{SUPERSEDED_FOLDER}/"
    )
    candidates = find_auxiliary_result_files(objects).union(
        objects.where(is_obsolete).select("path", "length")
    )
    for folder, tables in (
        (INGESTION_STATE, store.ingestion),
        (PROCESSING_STATE, store.processing),
    ):
        path = concat(lit(f"{folder}/"), "path")
        candidates = candidates.union(tables.superseded_files().select(path, "length"))
    return candidates
