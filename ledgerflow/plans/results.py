"""Jobs that publish a result without modifying ledgers or stored totals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerflow.operators import validation
from ledgerflow.operators.summaries import merge_summaries
from ledgerflow.plans.store import Store
from ledgerflow.plans.totals import import_history
from ledgerflow.schemas import SENDER
from ledgerflow.session import materialise_checkpoint, run_concurrently
from ledgerflow.sinks.results import publish_result
from ledgerflow.sources.results import SUMMARY_NAME, read_result
from ledgerflow.sources.text_files import scan_listed_records

VIEW_NAME = "transactions"


@dataclass(frozen=True)
class SummaryReport:
    """Counts of input files, files skipped for lacking the standard header, and invalid records in the rest."""

    n_files: int
    n_files_left_out: int
    n_records_left_out: int


def summarise_csv_files(
    store: Store,
    paths: Sequence[str],
    name: str = SUMMARY_NAME,
    quoted_line_feeds: bool = True,
) -> SummaryReport:
    """Summarise the files at `paths` (relative to the store) by sender and publish the result as `name`.

    Unlike a processing run, this includes the valid records of files that contain malformed ones.
    The default name overwrites the store's summary, so its history is imported first.
    """
    if name == SUMMARY_NAME:
        import_history(store, store.processing.next_batch_id())
    records = scan_listed_records(store.spark, store.root, paths, quoted_line_feeds)
    file_stats = materialise_checkpoint(validation.tally_files(records, [SENDER]))
    validation_results = materialise_checkpoint(validation.file_verdicts(file_stats))
    summaries = validation.summarise_files(
        file_stats, validation_results.where(~col("header_ok"))
    )
    (n_included_files, n_invalid_records), _ = run_concurrently(
        store.spark,
        validation_results.where("header_ok").agg(count("*"), F.sum("n_bad")).first,
        lambda: store.publish_summary(merge_summaries(summaries), name),
    )
    n_files = len(set(paths))
    return SummaryReport(n_files, n_files - n_included_files, n_invalid_records or 0)


def save_named_query(
    store: Store, transactions: DataFrame, sql: str, name: str
) -> DataFrame:
    """Run `sql` against a `transactions` view, publish the result as `name` and read it back.

    The temporary view is session-scoped and remains registered after the call.
    """
    transactions.createOrReplaceTempView(VIEW_NAME)
    query_result = transactions.sparkSession.sql(sql)
    publish_result(query_result, store.root, name)
    return read_result(store.spark, store.root, name, query_result.schema)
