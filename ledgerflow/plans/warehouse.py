"""Typed tables that are loaded incrementally in batches. Each class manages one folder.

Loads are idempotent by batch id: replaying a batch, for example after an interruption, is a no-op.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    pmod,
    shiftright,
    when,
)
from pyspark.sql.types import BinaryType, DateType, LongType, StringType

from ledgerflow.functions.times import utc_date, utc_month
from ledgerflow.locations import PathLike
from ledgerflow.operators import sketches, validation
from ledgerflow.operators.records import parse_records
from ledgerflow.operators.repeats import get_latest_versions
from ledgerflow.operators.summaries import for_report, merge_summaries, summarise
from ledgerflow.plans.process import ProcessSettings
from ledgerflow.plans.store import LEDGER, Store
from ledgerflow.schemas import (
    ERROR,
    LANDED_TRANSACTION,
    MEASURES,
    SENDER,
    TRANSACTION,
    build_schema,
)
from ledgerflow.session import (
    materialise_checkpoint,
    materialise_parquet,
    run_concurrently,
)
from ledgerflow.sinks.batch_tables import BatchTables, Table
from ledgerflow.sources.listing import FileSet


class CompactedTransactions:
    """Rows from valid landed files, compacted into one Parquet table partitioned by booking day."""

    _ROWS = Table(
        "transactions",
        build_schema(TRANSACTION, path=StringType(), booked_day=DateType()),
        partition_by="booked_day",
    )

    def __init__(self, spark: SparkSession, folder: PathLike):
        self._tables = BatchTables(spark, folder)

    def load(
        self,
        store: Store,
        settings: ProcessSettings = ProcessSettings(),
        listing: DataFrame | None = None,
    ) -> int:
        """Append rows from new valid files and return the number of files read, including invalid ones.

        The table tracks files in its own ledger, independently of the store's ledgers.
        """
        batch_id = self._tables.next_batch_id()
        listing = store.landed_files() if listing is None else listing
        files = FileSet.of(
            store.root, listing.join(self._tables.read(LEDGER), "path", "left_anti")
        )
        if files.n_files > 0:
            corrupt_record = when(col("fault").isNotNull(), col("record"))
            parsed_records = materialise_parquet(
                parse_records(settings.records_of(files)).withColumn(
                    "record", corrupt_record
                )
            )
            file_stats = validation.aggregate_parsed_records(parsed_records)
            validation_results = materialise_checkpoint(
                validation.file_verdicts(file_stats, files.files)
            )
            transactions = validation.get_transactions_excluding_files(
                parsed_records, validation_results.where(col("status") == ERROR)
            )
            transactions = transactions.withColumn("booked_day", utc_date("booked_at"))
            with self._tables.batch(batch_id) as batch:
                run_concurrently(
                    store.spark,
                    lambda: batch.append(self._ROWS, transactions),
                    lambda: batch.append(LEDGER, validation_results),
                )
        return files.n_files

    def read(self) -> DataFrame:
        """Return the transactions with their source `path` and `booked_day`."""
        return self._tables.read(self._ROWS)

    def control_totals(self) -> DataFrame:
        """Return row, file and amount totals per booking day, for reconciliation against the sources."""
        return (
            self.read()
            .groupBy("booked_day")
            .agg(
                count("*").alias("n_rows"),
                count_distinct("path").alias("n_files"),
                count("amount").alias("count_amount"),
                F.sum("amount").alias("sum_amount"),
            )
        )


class LatestTransactions:
    """The latest version of each transaction id. Rows with a null id are stored separately.

    Each range of about a million ids maps to one of 1,024 buckets. A load rewrites only the affected
    buckets, which are few if ids increase over time, and reads need only a plain scan.
    """

    _LATEST = Table(
        "latest_by_id",
        build_schema(LANDED_TRANSACTION, bucket=LongType()),
        partition_by="bucket",
    )
    _WITHOUT_ID = Table("without_id", LANDED_TRANSACTION)

    def __init__(self, spark: SparkSession, folder: PathLike):
        self._tables = BatchTables(spark, folder)

    def load(self, transactions: DataFrame, batch_id: int) -> None:
        """Upsert transactions by id. A late-arriving older version never overwrites a newer one."""
        if self._tables.has_batch(batch_id):
            return
        has_id = col("txn_id").isNotNull()
        bucket = pmod(shiftright("txn_id", 20), 1024)
        versions = transactions.where(has_id).select(
            *LANDED_TRANSACTION.names, bucket.alias("bucket")
        )
        if self._tables.last_change(self._LATEST) is not None:
            versions = versions.union(
                self._tables.read(self._LATEST).where(
                    _build_partition_filter(versions, "bucket")
                )
            )
        latest = get_latest_versions(versions).withColumn("bucket", bucket)
        with self._tables.batch(batch_id) as batch:
            run_concurrently(
                self._tables.spark,
                lambda: batch.replace_partitions(self._LATEST, latest),
                lambda: batch.append(
                    self._WITHOUT_ID, transactions.where(~has_id).hint("rebalance")
                ),
            )

    def read(self) -> DataFrame:
        """Return the latest row for each transaction id."""
        return self._tables.read(self._LATEST).drop("bucket")

    def read_without_id(self) -> DataFrame:
        """Return the rows with a null transaction id."""
        return self._tables.read(self._WITHOUT_ID)


class MonthlySummaries:
    """Monthly sender summaries, partitioned by booking month."""

    _KEYS = (SENDER, "booked_month")
    _MONTHS = Table(
        "months",
        build_schema(
            build_schema(account_sender_name=StringType(), booked_month=DateType()),
            MEASURES,
        ),
        partition_by="booked_month",
    )

    def __init__(self, spark: SparkSession, folder: PathLike):
        self._tables = BatchTables(spark, folder)

    def load(self, transactions: DataFrame, batch_id: int) -> None:
        """Merge a batch into the affected month partitions. Other partitions are neither read nor written."""
        if self._tables.has_batch(batch_id):
            return
        summaries = summarise(
            transactions.withColumn("booked_month", utc_month("booked_at")), self._KEYS
        )
        if self._tables.last_change(self._MONTHS) is not None:
            summaries = materialise_checkpoint(summaries)
            existing = self._tables.read(self._MONTHS).where(
                _build_partition_filter(summaries, "booked_month")
            )
            summaries = merge_summaries(existing.unionByName(summaries), self._KEYS)
        with self._tables.batch(batch_id) as batch:
            batch.replace_partitions(self._MONTHS, summaries)

    def read(self) -> DataFrame:
        """Return one summary row per sender and month."""
        return for_report(self._tables.read(self._MONTHS))


class ActiveSenders:
    """Incrementally updated sketches of the distinct senders per booking day."""

    _DAYS = Table(
        "days",
        build_schema(booked_day=DateType(), n_rows=LongType(), senders=BinaryType()),
        resolve=sketches.merge_daily_sketches,
    )

    def __init__(self, spark: SparkSession, folder: PathLike):
        self._tables = BatchTables(spark, folder)

    def load(self, transactions: DataFrame, batch_id: int) -> None:
        """Add a batch of transactions to the daily sketches."""
        if not self._tables.has_batch(batch_id):
            with self._tables.batch(batch_id) as batch:
                batch.append(
                    self._DAYS, sketches.build_daily_sender_sketches(transactions)
                )

    def estimates(self) -> DataFrame:
        """Return daily, monthly and overall row counts and distinct sender estimates from the sketches alone."""
        return sketches.estimate_distinct_senders(self._tables.read(self._DAYS))


def _build_partition_filter(df: DataFrame, partition_col: str) -> Column:
    """Build a literal predicate for partition pruning. The collect is bounded by the month or bucket count."""
    values = {row[0] for row in df.select(partition_col).distinct().collect()}
    return col(partition_col).isin(list(values - {None})) | (
        col(partition_col).isNull() & lit(None in values)
    )
