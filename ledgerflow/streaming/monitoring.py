"""Streaming tables that monitor pipeline health from the activity log. Each class owns one directory.

`start` polls every `poll_seconds`; if it is None, the query processes the available data and stops.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType

from ledgerflow.functions.times import period_number
from ledgerflow.locations import PathLike
from ledgerflow.operators.activity import extract_log_outcomes
from ledgerflow.operators.selection import landed_files
from ledgerflow.schemas import ERROR, PROCESSED, build_schema
from ledgerflow.streaming.outputs import StreamOutput
from ledgerflow.streaming.triggers import POLL_SECONDS


class ErrorRates:
    """File error rates over one-hour windows that slide every 15 minutes."""

    _SCHEMA = build_schema(
        window_start=TimestampType(), n_processed=LongType(), n_errors=LongType()
    )

    def __init__(self, spark: SparkSession, folder: PathLike):
        self._output = StreamOutput(spark, folder, self._SCHEMA, keys=["window_start"])

    def start(
        self, log: DataFrame, poll_seconds: float | None = POLL_SECONDS
    ) -> StreamingQuery:
        """Upsert the windows updated by each micro-batch of log lines."""
        windows = extract_log_outcomes(log).groupBy(
            window("ts", "1 hour", "15 minutes")
        )
        counts = windows.agg(
            count_if(col("status") == PROCESSED).alias("n_processed"),
            count_if(col("status") == ERROR).alias("n_errors"),
        )
        return self._output.start(
            counts.withColumn("window_start", col("window.start")), poll_seconds
        )

    def read(self) -> DataFrame:
        """Return counts and the error rate for each window with at least one outcome."""
        error_rate = col("n_errors") / (col("n_processed") + col("n_errors"))
        return self._output.read().withColumn("error_rate", error_rate)


class OverdueFiles:
    """Files with no processing outcome within `deadline_seconds` of landing."""

    _SCHEMA = build_schema(
        path=StringType(), landed_at=TimestampType(), on_time=BooleanType()
    )

    def __init__(
        self, spark: SparkSession, folder: PathLike, deadline_seconds: int = 900
    ):
        self._output = StreamOutput(
            spark, folder, self._SCHEMA, keys=["path", "landed_at"]
        )
        self._deadline = deadline_seconds

    def start(
        self,
        objects: DataFrame,
        log: DataFrame,
        poll_seconds: float | None = POLL_SECONDS,
    ) -> StreamingQuery:
        """Match a stream of listed objects with a stream of log lines, regardless of arrival order.

        A stream-stream join would hold every outcome of a frequently retried file in one task. Instead,
        events are grouped into time buckets as wide as the deadline. A file is on time if and only if
        the last outcome in its landing bucket is at or after the landing, or the first outcome in the
        next bucket meets the deadline. The state is therefore just three values per file and bucket,
        which are partially aggregated before the shuffle.
        """
        landings = landed_files(objects).select(
            "path",
            period_number("modification_time", self._deadline).alias("slot"),
            unix_seconds("modification_time").alias("landed"),
        )
        bucket_offset = col("slots_ahead")
        outcome_seconds = unix_seconds("ts")
        outcomes = (
            extract_log_outcomes(log)
            .withColumn("slots_ahead", explode(array(lit(0), lit(1))))
            .select(
                "path",
                (period_number("ts", self._deadline) - bucket_offset).alias("slot"),
                when(bucket_offset == 0, outcome_seconds).alias("in_slot"),
                when(bucket_offset == 1, outcome_seconds).alias("in_next_slot"),
            )
        )
        landed_seconds = F.min("landed")
        on_time = (F.max("in_slot") >= landed_seconds) | (
            F.min("in_next_slot") <= landed_seconds + self._deadline
        )
        file_statuses = (
            landings.unionByName(outcomes, allowMissingColumns=True)
            .groupBy("path", "slot")
            .agg(
                timestamp_seconds(landed_seconds).alias("landed_at"),
                coalesce(on_time, lit(False)).alias("on_time"),
            )
        )
        return self._output.start(
            file_statuses.dropna(subset="landed_at"), poll_seconds
        )

    def read(self) -> DataFrame:
        """Return `path` and `landed_at` for files with no on-time outcome so far."""
        return self._output.read().where(~col("on_time")).drop("on_time")
