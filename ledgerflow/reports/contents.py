"""Reports on the contents of landed files and inbox text files."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import layouts
from ledgerflow.operators.records import lines_to_numbered_records, lines_to_records
from ledgerflow.operators.selection import filter_by_suffix
from ledgerflow.plans import cutting
from ledgerflow.plans.repair import store_rejected_records
from ledgerflow.plans.store import Store
from ledgerflow.session import new_scratch_path
from ledgerflow.sources.snapshot import read_table


def header_drift(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the header layouts of the landed files and the row count for each layout."""
    return layouts.header_drift(_read_landed_records(spark, snapshot))


def infer_csv_types(spark: SparkSession, snapshot: str) -> DataFrame:
    """Infer the column types of each landed file."""
    return layouts.infer_column_types(_read_landed_records(spark, snapshot))


def duplicate_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find landed files that have the same content under different names."""
    return layouts.duplicate_files(_read_landed_records(spark, snapshot))


def rejected_records(
    spark: SparkSession, snapshot: str, output: str | None = None
) -> DataFrame:
    """Write rejected records and their reasons to the `output` store's quarantine table and return them."""
    store = Store(spark, output or new_scratch_path(spark, "store"))
    return store_rejected_records(store, _read_landed_records(spark, snapshot))


def chunk_rows(
    spark: SparkSession, snapshot: str, output: str | None = None, rows: int = 1_000
) -> DataFrame:
    """Split inbox text files into chunks under `output` and describe each written file."""
    records = lines_to_numbered_records(read_table(spark, snapshot, "inbox_lines"))
    chunks = cutting.write_chunks(
        records, output or new_scratch_path(spark, "chunks"), rows
    )
    return cutting.describe_chunks(chunks)


def split_parts(
    spark: SparkSession, snapshot: str, output: str | None = None, rows: int = 1_000
) -> DataFrame:
    """Split inbox CSV files into evenly sized parts under `output` and describe each written file."""
    lines = filter_by_suffix(read_table(spark, snapshot, "inbox_lines"), [".csv"])
    records = lines_to_numbered_records(lines)
    parts = cutting.write_parts(
        records, output or new_scratch_path(spark, "parts"), rows
    )
    return (
        cutting.describe_files(parts)
        .withColumnRenamed("path", "part_name")
        .drop("header")
    )


def _read_landed_records(spark: SparkSession, snapshot: str) -> DataFrame:
    return lines_to_records(read_table(spark, snapshot, "landed_lines"))
