"""The command line: one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import selection
from ledgerflow.operators.chunks import DEFAULT_ROWS
from ledgerflow.plans import cutting, ingest, landed, process, repair, results
from ledgerflow.plans.snapshot import take_snapshot
from ledgerflow.plans.store import Store
from ledgerflow.plans.warehouse import CompactedTransactions
from ledgerflow.plans.withdraw import withdraw_files
from ledgerflow.reports import (
    activity,
    contents,
    listings,
    published,
    senders,
    transactions,
)
from ledgerflow.session import build_session
from ledgerflow.sources.csv_files import scan_inferred
from ledgerflow.sources.results import SUMMARY_NAME
from ledgerflow.sources.snapshot import TABLES
from ledgerflow.sources.text_files import scan_numbered_records
from ledgerflow.streaming.files import watch_inbox, watch_store
from ledgerflow.streaming.triggers import POLL_SECONDS

REPORTS = {
    name: function
    for module in (senders, transactions, published, listings, activity, contents)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that `argv` names, and print its report or the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgerflow").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    result = args.command(spark, args)
    if isinstance(result, DataFrame) and args.save:
        result.write.parquet(args.save)
    elif isinstance(result, DataFrame):
        result.show(args.show, truncate=False)
    elif result is not None:
        print(result)


def _ingest(
    spark: SparkSession, args: argparse.Namespace
) -> ingest.IngestReport | None:
    """Land the new files of an inbox in a store."""
    store = Store(spark, args.store)
    settings = _build_ingest_settings(args)
    if args.watch is None:
        return ingest.ingest_inbox(store, args.inbox, settings)
    return watch_inbox(store, args.inbox, settings, args.watch).awaitTermination()


def _process(
    spark: SparkSession, args: argparse.Namespace
) -> process.ProcessReport | None:
    """Validate and summarise the pending files of a store, and publish the summary."""
    store = Store(spark, args.store)
    settings = _build_process_settings(
        args, cumulative=not args.batch_only, by_column_name=args.by_column_name
    )
    if args.watch is None:
        return process.process_pending(store, settings)
    return watch_store(store, settings, args.watch).awaitTermination()


def _run(spark: SparkSession, args: argparse.Namespace) -> tuple:
    """Ingest an inbox, then process the store."""
    return process.ingest_and_process(
        Store(spark, args.store), args.inbox, _build_ingest_settings(args)
    )


def _status(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the landed files by state."""
    store = Store(spark, args.store)
    return selection.file_counts(store.landed_files(), store.ledger_entries())


def _log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the activity log, newest entries first."""
    return (
        Store(spark, args.store)
        .activity_log()
        .orderBy("ts", "filename", ascending=False)
    )


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate all landed files, and add the bad ones to the error ledger."""
    return repair.quarantine_files(
        Store(spark, args.store), _build_process_settings(args)
    )


def _rejects(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep the rejected records of the failed files, with their reasons."""
    store = Store(spark, args.store)
    records = scan_numbered_records(
        repair.list_failed_files(store), not args.one_record_per_line
    )
    return repair.store_rejected_records(
        store, records.withColumn("line_pos", records.record_no)
    )


def _recover(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read failed files again by column name."""
    return repair.recover_failed_files(
        Store(spark, args.store), _build_process_settings(args)
    )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the summary afresh from the valid files in the processed and the error ledger."""
    repair.rebuild_summary_from_files(
        Store(spark, args.store), _build_process_settings(args)
    )


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take wrongly counted files back out of the summary."""
    paths = spark.createDataFrame([(path,) for path in args.paths], "path string")
    return withdraw_files(Store(spark, args.store), paths)


def _lineage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Trace each landed file to its pass, inbox file and chunk."""
    return landed.trace_landed_files(Store(spark, args.store))


def _layouts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tell which columns were filled in and dropped when Parquet files landed."""
    return landed.converted_layouts(Store(spark, args.store))


def _rebuild_ledger(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restore the processed and the error ledger from the activity log."""
    store = Store(spark, args.store)
    return repair.rebuild_ledger(store, store.numbered_log_lines())


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the valid landed files to a Parquet table with a folder per booking day."""
    table = CompactedTransactions(spark, args.table)
    table.load(Store(spark, args.store), _build_process_settings(args))
    return table.control_totals()


def _leftovers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the files of a store that nothing needs any more. None is deleted."""
    return repair.list_cleanup_candidates(Store(spark, args.store))


def _summarise(spark: SparkSession, args: argparse.Namespace) -> results.SummaryReport:
    """Publish the sender summary of some files of a store."""
    store = Store(spark, args.store)
    return results.summarise_csv_files(
        store, args.paths, args.name, not args.one_record_per_line
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the view `transactions`, and publish its result under a name."""
    store = Store(spark, args.store)
    if args.infer:
        rows = scan_inferred(
            spark, store.root, args.infer, not args.one_record_per_line
        )
    else:
        rows = landed.processed_transactions(store, _build_process_settings(args))
    return results.save_named_query(store, rows, args.sql, args.name)


def _split(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split the CSV files under a folder into parts of equal size."""
    records = cutting.read_numbered_records(spark, args.source)
    options = (args.rows, not args.no_header, args.delimiter, args.new_delimiter)
    return cutting.write_parts(records, args.destination, *options).files


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write an inbox and its store as the Parquet tables on which the reports run."""
    take_snapshot(Store(spark, args.store), args.inbox, args.snapshot, args.tables)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made reports on a snapshot folder."""
    return REPORTS[args.name](spark, args.snapshot)


def _build_ingest_settings(args: argparse.Namespace) -> ingest.IngestSettings:
    return ingest.IngestSettings(tuple(args.suffixes), args.size_limit, args.chunk_rows)


def _build_process_settings(
    args: argparse.Namespace, **others: bool
) -> process.ProcessSettings:
    return process.ProcessSettings(
        quoted_line_feeds=not args.one_record_per_line, **others
    )


def _build_parser() -> argparse.ArgumentParser:
    common, landing, reading, watching = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    common.add_argument(
        "--show", type=int, default=50, metavar="N", help="rows to print"
    )
    common.add_argument(
        "--save", metavar="FOLDER", help="write all rows as Parquet instead"
    )
    defaults = ingest.IngestSettings()
    landing.add_argument(
        "--suffixes", nargs="+", default=defaults.suffixes, metavar="SUFFIX"
    )
    landing.add_argument(
        "--size-limit", type=int, default=defaults.size_limit, metavar="BYTES"
    )
    landing.add_argument(
        "--chunk-rows", type=int, default=defaults.chunk_rows, metavar="N"
    )
    reading.add_argument(
        "--one-record-per-line",
        action="store_true",
        help="no quoted field holds a line feed",
    )
    watching.add_argument(
        "--watch",
        type=float,
        nargs="?",
        const=POLL_SECONDS,
        metavar="SECONDS",
        help="keep polling",
    )

    parser = argparse.ArgumentParser("ledgerflow")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, positionals: str, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_").replace("_", "-")
        purpose = command.__doc__
        sub = commands.add_parser(
            name, parents=[common, *options], help=purpose, description=purpose
        )
        for positional in positionals.split():
            sub.add_argument(positional)
        sub.set_defaults(command=command)
        return sub

    add(_ingest, "inbox store", landing, watching)
    processing = add(_process, "store", reading, watching)
    processing.add_argument(
        "--batch-only", action="store_true", help="publish the batch, not the totals"
    )
    processing.add_argument(
        "--by-column-name", action="store_true", help="take files of any layout"
    )
    add(_run, "inbox store", landing)
    for command in (_status, _log, _lineage, _layouts, _leftovers, _rebuild_ledger):
        add(command, "store")
    for command in (_quarantine, _rejects, _recover, _rebuild):
        add(command, "store", reading)
    add(_compact, "store table", reading)
    add(_query, "store name sql", reading).add_argument(
        "--infer",
        nargs="+",
        metavar="PATH",
        help="query these files, whatever their columns",
    )

    add(_withdraw, "store").add_argument(
        "paths", nargs="+", help="relative to the store"
    )
    summarise = add(_summarise, "store", reading)
    summarise.add_argument("paths", nargs="+", help="relative to the store")
    summarise.add_argument("--name", default=SUMMARY_NAME)

    split = add(_split, "source destination")
    split.add_argument("--rows", type=int, default=DEFAULT_ROWS, metavar="N")
    split.add_argument("--no-header", action="store_true")
    split.add_argument("--delimiter", default=",")
    split.add_argument("--new-delimiter")

    add(_snapshot, "inbox store snapshot").add_argument(
        "--tables", nargs="+", choices=TABLES, default=TABLES
    )
    report = add(_report, "")
    report.formatter_class = argparse.RawDescriptionHelpFormatter
    report.epilog = "\n".join(
        f"{name:28} {function.__doc__}" for name, function in REPORTS.items()
    )
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of those below"
    )
    report.add_argument("snapshot")
    return parser
