"""Validate landed files, summarise the valid ones and publish the result.

Each run writes its summaries, ledger entries and log lines as one batch, which is committed only after
the result is published. An interrupted run leaves its files pending, so the next run counts them
exactly once. The first run imports any result the store has previously published.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerflow.locations import PathLike
from ledgerflow.operators import selection, validation
from ledgerflow.operators.summaries import for_report, merge_summaries
from ledgerflow.plans import totals
from ledgerflow.plans.ingest import IngestReport, IngestSettings, ingest_inbox
from ledgerflow.plans.store import Store
from ledgerflow.plans.totals import FILE_SUMMARIES
from ledgerflow.schemas import ERROR, SENDER
from ledgerflow.session import materialise_checkpoint, run_concurrently
from ledgerflow.sinks.batch_tables import Batch
from ledgerflow.sources.listing import FileSet
from ledgerflow.sources.text_files import scan_records


@dataclass(frozen=True)
class ProcessSettings:
    """Read and publish options for a processing run.

    Attributes:
        cumulative: Publish the summary of all batches to date instead of only the current batch.
        by_column_name: Accept any file whose header has sender and amount columns, and validate only those.
        quoted_line_feeds: Allow line feeds in quoted fields. If the input has none, disabling this
            saves a pass over the files and limits the effect of an unmatched quote to its own line.
    """

    cumulative: bool = True
    by_column_name: bool = False
    quoted_line_feeds: bool = True

    def records_of(self, files: FileSet) -> DataFrame:
        """Read records from `files` using these settings."""
        return scan_records(files, self.quoted_line_feeds)


@dataclass(frozen=True)
class ProcessReport:
    """Counts of the pending files found by a run and of those that failed validation."""

    n_pending: int = 0
    n_errors: int = 0


def process_pending(
    store: Store,
    settings: ProcessSettings = ProcessSettings(),
    listing: DataFrame | None = None,
) -> ProcessReport:
    """Process landed files that are in neither the processed nor the error ledger.

    Files are selected from `listing` if given, otherwise from the store's landing folder.
    """
    batch_id = store.processing.next_batch_id()
    listing = store.landed_files() if listing is None else listing
    pending_files = selection.get_pending_files(
        listing, store.ledger_entries("processed", "error")
    )
    files = FileSet.of(store.root, totals.exclude_withdrawn(store, pending_files))
    if files.n_files == 0:
        if settings.cumulative:
            totals.refresh_totals(store)
        return ProcessReport()

    batch_id = totals.import_history(store, batch_id)
    file_stats, validation_results = validate_files(files, settings)
    failed_files = validation_results.where(col("status") == ERROR)
    summaries = validation.summarise_files(file_stats, failed_files)
    with store.processing.batch(batch_id) as batch:
        n_errors, *_ = run_concurrently(
            store.spark,
            failed_files.count,
            lambda: _publish(store, batch, summaries.drop("path"), settings.cumulative),
            lambda: batch.append(FILE_SUMMARIES, summaries),
            lambda: store.record(batch, validation_results),
        )
    return ProcessReport(files.n_files, n_errors)


def read_processed_file_summaries(store: Store) -> DataFrame:
    """Read the stored summaries of processed files, per `path` and sender."""
    return for_report(store.processing.read(FILE_SUMMARIES).drop("batch_id"))


def ingest_and_process(
    store: Store, inbox: PathLike, settings: IngestSettings = IngestSettings()
) -> tuple[IngestReport, ProcessReport]:
    """Run the full pipeline: ingest new inbox files, then update the published summary."""
    return ingest_inbox(store, inbox, settings), process_pending(store)


def validate_files(
    files: FileSet, settings: ProcessSettings
) -> tuple[DataFrame, DataFrame]:
    """Return statistics per file and sender, and the validation result for each file.

    Files are read one page of paths at a time.
    """
    compute_stats, validate = (
        partial(validation.tally_files, keys=[SENDER]),
        validation.file_verdicts,
    )
    if settings.by_column_name:
        compute_stats, validate = (
            validation.tally_by_column_name,
            validation.verdicts_by_column_name,
        )
    page_stats = (
        materialise_checkpoint(compute_stats(settings.records_of(page)))
        for page in files.pages()
    )
    file_stats = reduce(DataFrame.union, page_stats)
    return file_stats, materialise_checkpoint(validate(file_stats, files.files))


def _publish(
    store: Store, batch: Batch, summaries: DataFrame, cumulative: bool
) -> None:
    if cumulative:
        totals.publish_totals(
            store,
            batch,
            merge_summaries(summaries.union(totals.read_cumulative_summaries(store))),
        )
    else:
        store.publish_summary(merge_summaries(summaries))
