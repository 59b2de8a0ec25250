"""Snapshot an inbox and its store as Parquet tables for reporting."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from ledgerflow.functions.csv_text import record_to_line
from ledgerflow.functions.paths import PARQUET_SUFFIX
from ledgerflow.functions.times import truncate_to_second
from ledgerflow.locations import PathLike, resolve_location
from ledgerflow.operators.selection import filter_by_suffix, landed_files
from ledgerflow.operators.skew import join_null_safe, broadcast_if_small
from ledgerflow.operators.summaries import merge_summaries
from ledgerflow.operators.validation import get_valid_transactions
from ledgerflow.plans.store import Store
from ledgerflow.session import materialise_checkpoint
from ledgerflow.sources.listing import FileSet, list_files
from ledgerflow.sources.parquet_files import readable_layouts, scan_transactions
from ledgerflow.sources.snapshot import TABLES
from ledgerflow.sources.text_files import scan_numbered_records, scan_records


def take_snapshot(
    store: Store,
    inbox: PathLike,
    folder: PathLike,
    tables: Iterable[str] = tuple(TABLES),
) -> None:
    """Write the given tables to a new `folder`. Files are read only for tables that need their contents."""
    # Match the log's second precision; otherwise a file could appear modified after it was processed.
    modification_time = truncate_to_second("modification_time")
    objects = materialise_checkpoint(
        list_files(store.spark, store.root).withColumn(
            "modification_time", modification_time
        )
    )
    inbox_listing = materialise_checkpoint(list_files(store.spark, inbox))
    landed = FileSet.fixed(store.root, landed_files(objects))
    accepted = FileSet.fixed(inbox, filter_by_suffix(inbox_listing))
    is_parquet = col("path").endswith(PARQUET_SUFFIX)
    parquet_files = accepted.where(is_parquet)
    table_loaders = {
        "store_objects": lambda: objects,
        "inbox_files": lambda: inbox_listing,
        "ledger_texts": lambda: _to_ledger_segments(store.ledger_entries()),
        "log_lines": store.numbered_log_lines,
        "old_results": lambda: merge_summaries(store.previous_results()).withColumn(
            "batch_id", lit(0)
        ),
        "txn_rows": lambda: _read_landed_transactions(landed, objects),
        "landed_lines": lambda: _read_file_lines(landed),
        "inbox_lines": lambda: _read_file_lines(accepted.where(~is_parquet)),
        "inbox_parquet_rows": lambda: scan_transactions(
            parquet_files, readable_layouts(parquet_files)
        ),
    }
    for name in tables:
        target = resolve_location(store.spark, folder) / f"{name}.parquet"
        table_loaders[name]().to(TABLES[name]).write.parquet(target.uri)


def _to_ledger_segments(entries: DataFrame) -> DataFrame:
    """Create one segment per entry. As in any text ledger, a semicolon in a path is read as a delimiter."""
    return entries.withColumns(
        {"segment_id": monotonically_increasing_id(), "content": col("path")}
    )


def _read_landed_transactions(files: FileSet, objects: DataFrame) -> DataFrame:
    transactions = get_valid_transactions(scan_records(files))
    landing_times = landed_files(objects).select(
        "path", col("modification_time").alias("landed_at")
    )
    return join_null_safe(transactions, broadcast_if_small(landing_times), ["path"])


def _read_file_lines(files: FileSet) -> DataFrame:
    line = record_to_line(col("record"), opens_file=col("record_no") == 0)
    return scan_numbered_records(files).withColumns(
        {"line_pos": col("record_no"), "line_text": line}
    )
