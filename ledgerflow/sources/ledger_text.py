"""Readers for plain-text ledgers and logs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, split
from pyspark.sql.types import StringType

from ledgerflow.locations import PathLike, resolve_location
from ledgerflow.schemas import build_schema
from ledgerflow.session import create_empty_dataframe

ENTRY_SEPARATOR = ";"


def read_text_ledgers(
    spark: SparkSession, ledgers: Mapping[str, PathLike]
) -> DataFrame:
    """Read entries (`ledger`, `path`) from ledgers stored as semicolon-delimited paths.

    Each ledger is a file or a folder of files; a missing ledger is treated as empty. The semicolon
    is used as the line separator, so Spark can split even a single large ledger across tasks.
    """
    ledger_dfs = [
        _read_delimited_text(spark, ledger_path, ENTRY_SEPARATOR)
        .where(col("value") != "")
        .select(lit(name).alias("ledger"), col("value").alias("path"))
        for name, ledger_path in ledgers.items()
    ]
    return reduce(DataFrame.unionByName, ledger_dfs)


def split_ledger_texts(segments: DataFrame) -> DataFrame:
    """Explode the ledger text in the `content` column into entries (`ledger`, `path`)."""
    paths = explode(split("content", ENTRY_SEPARATOR))
    return segments.select("ledger", paths.alias("path")).where(col("path") != "")


def read_text_log(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read lines (`line_text`) from a log file or folder; a missing log is treated as empty."""
    return _read_delimited_text(spark, path, "\n").toDF("line_text")


def _read_delimited_text(
    spark: SparkSession, path: PathLike, separator: str
) -> DataFrame:
    location = resolve_location(spark, path)
    if not location.exists():
        return create_empty_dataframe(spark, build_schema(value=StringType()))
    return spark.read.text(
        location.pattern, lineSep=separator, recursiveFileLookup=True
    )
