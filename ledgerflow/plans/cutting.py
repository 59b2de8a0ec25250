"""Jobs that split text files into smaller files, preserving record text and order.

The input is numbered records: `path`, `record_no` (0 is the header), `record`, and the file's `n_rows`.
Each output file is written by a separate task, so large inputs are split in parallel across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, regexp_extract, when

from ledgerflow.functions import csv_text, paths
from ledgerflow.locations import PathLike
from ledgerflow.operators.chunks import DEFAULT_ROWS, Cutting, assign_pieces
from ledgerflow.operators.selection import filter_by_suffix
from ledgerflow.sinks.named_files import write_records
from ledgerflow.sources.listing import FileSet, list_files
from ledgerflow.sources.text_files import scan_numbered_records

_CHUNK_PATH_PATTERN = r"(?s)\A(.*)\.chunk_([0-9]+)\.csv\z"


def read_numbered_records(
    spark: SparkSession, source: PathLike, suffixes: Sequence[str] = (".csv",)
) -> DataFrame:
    """Read numbered records from the files under `source` that have one of the given suffixes."""
    listing = filter_by_suffix(list_files(spark, source), suffixes)
    return scan_numbered_records(FileSet.of(source, listing))


def write_chunks(
    records: DataFrame, destination: PathLike, rows: int = DEFAULT_ROWS
) -> FileSet:
    """Write `<path>.chunk_<id>.csv` files with headers, using the same chunking as large-file ingestion."""
    chunk_path = format_string("%s.chunk_%s.csv", "path", "piece")
    chunks = assign_pieces(records, Cutting(rows)).withColumn("path", chunk_path)
    return FileSet.fixed(destination, write_records(chunks, destination, replace=True))


def write_parts(
    records: DataFrame,
    destination: PathLike,
    rows: int = DEFAULT_ROWS,
    repeat_header: bool = True,
    delimiter: str = ",",
    new_delimiter: str | None = None,
) -> FileSet:
    """Write `<stem>_part_<k>.csv` files of up to `rows` data records each, with k starting at 1.

    The source `delimiter` is preserved unless `new_delimiter` is given.
    """
    if new_delimiter not in (None, delimiter):
        converted_record = csv_text.change_delimiter(
            col("record"), delimiter, new_delimiter
        )
        records = records.withColumn("record", converted_record)
    parts = assign_pieces(records, Cutting(rows, header_counts=False), repeat_header)
    output_df = parts.withColumn("path", paths.part_path(col("path"), col("piece") + 1))
    return FileSet.fixed(
        destination, write_records(output_df, destination, replace=True)
    )


def describe_files(files: FileSet) -> DataFrame:
    """Read files with headers and return each file's `header`, `n_rows`, `first_record` and `last_record`."""
    positions = {"header": lit(0), "first_record": lit(1), "last_record": col("n_rows")}
    aggregates = (
        F.max(when(col("record_no") == position, col("record"))).alias(name)
        for name, position in positions.items()
    )
    boundary_records = scan_numbered_records(files).where(
        col("record_no").isin(*positions.values())
    )
    return boundary_records.groupBy("path", "n_rows").agg(*aggregates)


def describe_chunks(chunks: FileSet) -> DataFrame:
    """Run `describe_files` on the output of `write_chunks`, keyed by source `path` and `chunk_id`."""
    return describe_files(chunks).select(
        regexp_extract("path", _CHUNK_PATH_PATTERN, 1).alias("path"),
        regexp_extract("path", _CHUNK_PATH_PATTERN, 2).cast("long").alias("chunk_id"),
        "header",
        "n_rows",
        "first_record",
        "last_record",
    )
