"""Streaming tables derived from transactions. Each class owns one directory.

`start` takes a streaming DataFrame and polls every `poll_seconds`; if it is None, the query processes
the available data and stops. No watermarks are used: rows can arrive weeks late and must still be
counted, so state is retained indefinitely.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, sha2, to_json, unhex, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from ledgerflow.functions.times import utc_date
from ledgerflow.locations import PathLike, resolve_location
from ledgerflow.operators.outliers import compute_baselines, find_baseline_outliers
from ledgerflow.operators.summaries import for_report, summarise
from ledgerflow.schemas import (
    SENDER,
    SUMMARY,
    TRANSACTION,
    TRANSACTION_COLUMNS,
    build_schema,
)
from ledgerflow.sinks.batch_tables import BatchTables, Table
from ledgerflow.streaming.outputs import StreamOutput
from ledgerflow.streaming.triggers import POLL_SECONDS


class RunningStats:
    """Cumulative summary statistics per sender."""

    def __init__(self, spark: SparkSession, folder: PathLike):
        self._output = StreamOutput(spark, folder, SUMMARY, keys=[SENDER])

    def start(
        self, stream: DataFrame, poll_seconds: float | None = POLL_SECONDS
    ) -> StreamingQuery:
        """Upsert the sender summaries updated by each micro-batch."""
        return self._output.start(summarise(stream), poll_seconds)

    def read(self) -> DataFrame:
        """Return one row per sender."""
        return for_report(self._output.read())


class DailyTotals:
    """Row counts and amount totals per sender and booking day. Late rows update their original booking day."""

    _SCHEMA = build_schema(
        account_sender_name=StringType(),
        booked_day=DateType(),
        n_rows=LongType(),
        count_amount=LongType(),
        sum_amount=DoubleType(),
    )

    def __init__(self, spark: SparkSession, folder: PathLike):
        self._output = StreamOutput(
            spark, folder, self._SCHEMA, keys=[SENDER, "booked_day"]
        )

    def start(
        self, stream: DataFrame, poll_seconds: float | None = POLL_SECONDS
    ) -> StreamingQuery:
        """Upsert the daily totals updated by each micro-batch, excluding rows without a booking time."""
        booked_transactions = stream.withColumn(
            "booked_day", utc_date("booked_at")
        ).dropna(subset="booked_day")
        totals = booked_transactions.groupBy(SENDER, "booked_day").agg(
            count("*").alias("n_rows"),
            count("amount").alias("count_amount"),
            F.sum("amount").alias("sum_amount"),
        )
        return self._output.start(totals, poll_seconds)

    def read(self) -> DataFrame:
        """Return one row per sender and day."""
        return for_report(self._output.read())


class DistinctTransactions:
    """Transactions deduplicated across the entire stream. Rows without an id are always retained."""

    def __init__(self, spark: SparkSession, folder: PathLike):
        self._output = StreamOutput(spark, folder, TRANSACTION)

    def start(
        self, stream: DataFrame, poll_seconds: float | None = POLL_SECONDS
    ) -> StreamingQuery:
        """Deduplicate rows within and across micro-batches and append the result.

        The state stores a 256-bit digest per row, so its size is independent of text field length.
        """
        transactions = stream.select(*TRANSACTION_COLUMNS)
        has_id = col("txn_id").isNotNull()
        deduplicated = (
            transactions.where(has_id)
            .withColumn("digest", _row_digest())
            .dropDuplicates(["digest"])
        )
        output_df = deduplicated.drop("digest").unionByName(transactions.where(~has_id))
        return self._output.start(output_df, poll_seconds)

    def read(self) -> DataFrame:
        """Return the deduplicated transactions."""
        return self._output.read()


class AmountAlerts:
    """Transactions whose amount is an outlier relative to the sender's historical baseline."""

    _BASELINES = Table(
        "senders",
        build_schema(
            account_sender_name=StringType(),
            mean_amount=DoubleType(),
            std_amount=DoubleType(),
        ),
    )
    _SCHEMA = build_schema(
        txn_id=LongType(),
        account_sender_name=StringType(),
        amount=DoubleType(),
        path=StringType(),
        z_score=DoubleType(),
    )

    def __init__(self, spark: SparkSession, folder: PathLike):
        self._baselines = BatchTables(
            spark, resolve_location(spark, folder) / "baselines"
        )
        self._output = StreamOutput(spark, folder, self._SCHEMA)

    def set_baselines(self, summaries: DataFrame) -> None:
        """Compute and store sender baselines from historical summaries. The stream never updates them."""
        with self._baselines.batch() as batch:
            batch.replace(self._BASELINES, compute_baselines(summaries))

    def start(
        self, stream: DataFrame, poll_seconds: float | None = POLL_SECONDS
    ) -> StreamingQuery:
        """Append each micro-batch's alerts.

        The join runs per batch, so Spark can broadcast the baselines if their files are small, and
        otherwise split partitions skewed by a hot sender key.
        """
        if self._baselines.last_change(self._BASELINES) is None:
            raise ValueError("set the baselines before starting the alerts")

        def detect_outliers(batch_df: DataFrame) -> DataFrame:
            return find_baseline_outliers(
                batch_df, self._baselines.read(self._BASELINES)
            )

        transactions = stream.select("txn_id", SENDER, "amount", "path")
        return self._output.start(transactions, poll_seconds, detect_outliers)

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        return self._output.read()


def _row_digest() -> Column:
    """Return the SHA-256 of the row's values as a JSON array. NaNs and signed zeros are normalised."""
    normalised_columns = {
        "amount": col("amount") + 0.0,
        "booked_at": unix_micros("booked_at"),
    }
    values = (
        normalised_columns.get(name, col(name)).cast("string").cast("binary")
        for name in TRANSACTION_COLUMNS
    )
    return unhex(sha2(to_json(array(*values)), 256))
