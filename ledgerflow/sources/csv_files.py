"""Reads CSV files with an unknown schema using Spark's CSV reader."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.locations import PathLike, resolve_location
from ledgerflow.sources.scans import is_hidden


def scan_inferred(
    spark: SparkSession,
    root: PathLike,
    paths: Sequence[str],
    quoted_line_feeds: bool = False,
) -> DataFrame:
    """Read CSV files that share a header, or folders of them, with schema inference.

    Inference requires an extra pass over the data, and `quoted_line_feeds` makes files non-splittable.
    A header mismatch fails the read instead of silently misaligning columns by position.
    """
    root = resolve_location(spark, root)
    if hidden_paths := [path for path in paths if is_hidden(path)]:
        raise ValueError(
            f"Spark would silently skip files with names such as {hidden_paths[0]!r}"
        )
    return spark.read.option("timeZone", "UTC").csv(
        [(root / path).pattern for path in sorted(set(paths))],
        header=True,
        inferSchema=True,
        enforceSchema=False,
        escape='"',
        charToEscapeQuoteEscaping='"',
        multiLine=quoted_line_feeds,
    )
