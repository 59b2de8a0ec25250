"""Reads snapshots: folders of Parquet tables holding a store's transactions, listings, ledgers and log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType

from ledgerflow.schemas import (
    LANDED_TRANSACTION,
    LISTING,
    SUMMARY,
    TRANSACTION,
    build_schema,
)
from ledgerflow.sources.ledger_text import split_ledger_texts

_FILE_LINES = build_schema(
    path=StringType(), line_pos=LongType(), line_text=StringType()
)

# Explicit schemas avoid a schema inference job on every read.
TABLES = {
    "txn_rows": LANDED_TRANSACTION,
    "landed_lines": _FILE_LINES,
    "inbox_lines": _FILE_LINES,
    "inbox_parquet_rows": build_schema(build_schema(path=StringType()), TRANSACTION),
    "inbox_files": LISTING,
    "store_objects": LISTING,
    "ledger_texts": build_schema(
        segment_id=LongType(), ledger=StringType(), content=StringType()
    ),
    "log_lines": build_schema(line_no=LongType(), line_text=StringType()),
    "old_results": build_schema(build_schema(batch_id=LongType()), SUMMARY),
}


def read_table(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    """Read one of `TABLES` from `<snapshot>/<name>.parquet`."""
    return spark.read.schema(TABLES[name]).parquet(f"{snapshot}/{name}.parquet")


def read_ledger_entries(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the entries (`ledger`, `path`) of the snapshot's ledgers."""
    return split_ledger_texts(read_table(spark, snapshot, "ledger_texts"))
