"""Access to a store, the folder that holds landed files, results, ledgers and the activity log.

    datas/data_<n>.csv          landed files
    results/<name>.csv/         published results, one CSV file each
    state/ingestion/            landings and the sent ledger
    state/processing/           summaries, the processed and error ledgers, and the log
    previous_results/           optional: baseline for the totals, used instead of the published result

Ingestion and processing commit independently, so one job of each kind can run concurrently.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, raise_error, struct
from pyspark.sql.types import LongType, StringType

from ledgerflow.functions.log_text import format_log_line
from ledgerflow.functions.paths import LANDING_FOLDER
from ledgerflow.locations import PathLike, resolve_location
from ledgerflow.operators.activity import parse_log
from ledgerflow.operators.ordering import with_preceding_sums
from ledgerflow.operators.selection import get_ledger_paths
from ledgerflow.operators.summaries import for_report
from ledgerflow.schemas import ERROR, LOG_LINE, PROCESSED, SENT, SUMMARY, build_schema
from ledgerflow.session import materialise_checkpoint, run_concurrently
from ledgerflow.sinks.batch_tables import (
    Batch,
    BatchTables,
    Table,
    build_write_order_key,
)
from ledgerflow.sinks.results import publish_result
from ledgerflow.sources.ledger_text import read_text_ledgers, read_text_log
from ledgerflow.sources.listing import list_files
from ledgerflow.sources.results import (
    SUMMARY_NAME,
    read_result,
    read_result_files,
    get_result_folder,
)

# Paths of the optional pre-existing plain-text ledgers and log, which are treated as read-only.
TEXT_LEDGERS = {
    "sent": "processed/processed_local_list.txt",
    "processed": "processed/processed_list.txt",
    "error": "errors/errors_list.txt",
}
TEXT_LOG = "logs/activity.log"

PREVIOUS_RESULTS = "previous_results"
INGESTION_STATE = "state/ingestion"
PROCESSING_STATE = "state/processing"

_LEDGER_TO_STATUS = {"sent": SENT, "processed": PROCESSED, "error": ERROR}

LEDGER = Table(
    "ledger", build_schema(path=StringType(), status=StringType(), batch_id=LongType())
)
LOG = Table("log", LOG_LINE, format="text")

# Paths whose entries in the processed and error text ledgers were superseded by a rebuild.
REBUILT = Table("rebuilt", build_schema(path=StringType()))


class Store:
    """Reads and writes the store at `root`, a path or URI. Missing data is read as empty."""

    def __init__(self, spark: SparkSession, root: PathLike):
        self.spark = spark
        self.root = resolve_location(spark, root)
        self.ingestion = BatchTables(spark, self.root / INGESTION_STATE)
        self.processing = BatchTables(spark, self.root / PROCESSING_STATE)

    def landed_files(self) -> DataFrame:
        """List the files in the landing folder, with paths relative to the root."""
        return list_files(self.spark, self.root, LANDING_FOLDER, spread_levels=0)

    def processed_files(self) -> DataFrame:
        """List the landed files that are in the processed ledger."""
        processed_paths = get_ledger_paths(
            self.ledger_entries("processed"), "processed"
        )
        return self.landed_files().join(processed_paths, "path", "left_semi")

    def ledger_entries(self, *ledgers: str) -> DataFrame:
        """Return the (`ledger`, `path`) entries of the given ledgers, defaulting to all three."""
        ledgers = ledgers or tuple(TEXT_LEDGERS)
        entries = read_text_ledgers(
            self.spark, {name: self.root / TEXT_LEDGERS[name] for name in ledgers}
        )
        rebuilt_paths = self.processing.read(REBUILT).toDF("rebuilt")
        entries = entries.join(
            rebuilt_paths, expr("path = rebuilt AND ledger != 'sent'"), "left_anti"
        )
        for name in ledgers:
            table = (self.ingestion if name == "sent" else self.processing).read(LEDGER)
            table_entries = table.where(col("status") == _LEDGER_TO_STATUS[name])
            entries = entries.unionByName(
                table_entries.select(lit(name).alias("ledger"), "path")
            )
        return entries

    def log_lines(self) -> DataFrame:
        """Return all raw activity log lines as `line_text`."""
        text_log, table_log = self._log_parts()
        return text_log.union(table_log)

    def numbered_log_lines(self) -> DataFrame:
        """Return `log_lines` with a `line_no` column that gives the write order."""
        text_log, table_log = (
            lines.withColumn(
                "place", struct(lit(source_index), build_write_order_key())
            )
            for source_index, lines in enumerate(self._log_parts())
        )
        return with_preceding_sums(
            materialise_checkpoint(text_log.union(table_log)), ["place"], line_no=lit(1)
        ).drop("place")

    def activity_log(self) -> DataFrame:
        """Return log lines with parsed `ts`, `filename` and `message`, which are null for malformed lines."""
        return parse_log(self.log_lines())

    def summary(self, name: str = SUMMARY_NAME) -> DataFrame:
        """Read a published sender summary."""
        return read_result(self.spark, self.root, name)

    def has_summary(self) -> bool:
        """Return whether the sender summary's result folder exists."""
        return get_result_folder(self.root, SUMMARY_NAME).exists()

    def checked_summary(self) -> DataFrame:
        """Read the published summary for use as a baseline, failing on truncated rows."""
        return _force_full_row_parsing(self.summary())

    def publish_summary(self, summary: DataFrame, name: str = SUMMARY_NAME) -> None:
        """Publish a sender summary as a single CSV file, replacing the previous version."""
        publish_result(for_report(summary.select(*SUMMARY.names)), self.root, name)

    def has_previous_results(self) -> bool:
        """Return whether the store has a `previous_results/` folder."""
        return (self.root / PREVIOUS_RESULTS).exists()

    def previous_results(self) -> DataFrame:
        """Read all summaries under `previous_results/`, failing if any is unreadable."""
        return _force_full_row_parsing(
            read_result_files(self.spark, self.root / PREVIOUS_RESULTS, SUMMARY)
        )

    def append_ledger(self, outcomes: DataFrame, batch_id: int) -> None:
        """Append distinct (`path`, `status`) pairs to the ledger. A replayed or empty batch is a no-op."""
        if not outcomes.isEmpty():
            self.processing.append_once(
                LEDGER, outcomes.select("path", "status").distinct(), batch_id
            )

    def append_log(
        self, outcomes: DataFrame, batch_id: int, timestamp: datetime | None = None
    ) -> None:
        """Append log lines like `append_ledger`, with independent batch ids. `timestamp` defaults to now."""
        self.processing.append_once(
            LOG, _format_log_lines(outcomes, timestamp), batch_id
        )

    def record(self, batch: Batch, outcomes: DataFrame) -> None:
        """Append each `path` and `status` to both the ledger and the log in an open processing batch."""
        run_concurrently(
            self.spark,
            lambda: batch.append(LEDGER, outcomes),
            lambda: self.log(batch, outcomes),
        )

    def log(self, batch: Batch, outcomes: DataFrame) -> None:
        """Append each `path` and `status` to the log only, in an open processing batch."""
        batch.append(LOG, _format_log_lines(outcomes, None))

    def _log_parts(self) -> tuple[DataFrame, DataFrame]:
        return read_text_log(self.spark, self.root / TEXT_LOG), self.processing.read(
            LOG
        )


def _force_full_row_parsing(summaries: DataFrame) -> DataFrame:
    """Fail on a null `count_amount`, because column pruning can make Spark miss truncated rows."""
    missing_count_error = raise_error(lit("a row of the earlier results has no count"))
    return summaries.withColumn(
        "count_amount", coalesce("count_amount", missing_count_error)
    )


def _format_log_lines(outcomes: DataFrame, timestamp: datetime | None) -> DataFrame:
    timestamp = timestamp or datetime.now(timezone.utc)
    timestamp_col = lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )
    return outcomes.select(
        format_log_line(timestamp_col, col("path"), col("status")).alias("line_text")
    )
