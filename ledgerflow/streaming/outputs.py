"""Stores a stream's output table and its checkpoint in a single directory."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from ledgerflow.locations import PathLike, resolve_location
from ledgerflow.schemas import build_schema
from ledgerflow.sinks.batch_tables import BatchTables, Table
from ledgerflow.streaming.triggers import start_stream

# By default, a file source ignores new files more than a week older than the newest it has seen.
_MAX_FILE_AGE = "3650000d"


def read_stream(
    spark: SparkSession,
    folder: PathLike,
    schema: StructType,
    file_format: str = "parquet",
    **options: str
) -> DataFrame:
    """Stream rows from files arriving under `folder`, regardless of modification time.

    `options` are passed to Spark's file source; use `maxBytesPerTrigger` to process a large backlog
    in bounded batches.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE, lineSep="\n"
    )
    return reader.load(
        resolve_location(spark, folder).pattern, file_format, schema, **options
    )


class StreamOutput:
    """An exactly-once table sink for a single stream. Upserts on `keys` if given, otherwise appends."""

    def __init__(
        self,
        spark: SparkSession,
        folder: PathLike,
        schema: StructType,
        keys: Sequence[str] = (),
    ):
        self._tables = BatchTables(spark, folder)
        resolver = partial(_get_latest_per_key, keys) if keys else None
        self._table = Table(
            "rows", build_schema(schema, batch_id=LongType()), resolve=resolver
        )

    def start(
        self,
        stream: DataFrame,
        poll_seconds: float | None,
        transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Apply `transform_batch` to each micro-batch's new or updated rows and write the result."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self._tables.has_batch(batch_id):
                # A replayed batch is not rewritten, but must be evaluated to keep the state store in sync.
                batch_df.write.format("noop").mode("append").save()
                return
            with self._tables.batch(batch_id) as batch:
                batch.append(self._table, transform_batch(batch_df))

        return start_stream(
            stream,
            write_batch,
            self._tables.root / "checkpoint",
            poll_seconds,
            "update",
        )

    def read(self) -> DataFrame:
        """Return the table as of the last committed micro-batch."""
        return self._tables.read(self._table).drop("batch_id")


def _get_latest_per_key(keys: Sequence[str], versions: DataFrame) -> DataFrame:
    value_columns = (name for name in versions.columns if name not in keys)
    return versions.groupBy(*keys).agg(
        *(max_by(name, "batch_id").alias(name) for name in value_columns)
    )
