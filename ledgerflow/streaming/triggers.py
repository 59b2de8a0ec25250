"""Configures the trigger and starts a `foreachBatch` streaming query."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.locations import Location

POLL_SECONDS = 60


def start_stream(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], object],
    checkpoint: Location,
    poll_seconds: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that triggers every `poll_seconds`; if None, process the available data and stop."""
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint.uri
    )
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    return writer.foreachBatch(handle_batch).start()
