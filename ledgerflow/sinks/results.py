"""Publishes a result as a single CSV file with a header in a store's `results/<name>.csv` folder."""

import io
import uuid

import pyarrow as pa
from pyarrow.fs import FileInfo
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.locations import Location, PathLike, resolve_location
from ledgerflow.sinks.named_files import assemble_files
from ledgerflow.sources.results import (
    CSV_OPTIONS,
    LONE_NULL,
    SUMMARY_NAME,
    get_result_folder,
)

# Archive folder for previous results that had multiple part files.
SUPERSEDED_FOLDER = "superseded_results"

_PART_NAME = "part-00000.csv"
_JOINED_NAME = "joined.csv"


def publish_result(
    df: DataFrame, store_root: PathLike, name: str = SUMMARY_NAME
) -> None:
    """Publish `df` under `name`, replacing any previous result with that name.

    The file is staged and then renamed over the old one, so readers always see a complete result, a
    failure leaves the old result intact, and `df` may be derived from it. Rows are computed and
    formatted in parallel with their order preserved; only part file concatenation runs in a single task.
    """
    root = resolve_location(df.sparkSession, store_root)
    folder = get_result_folder(root, name)
    with root.drafts() as staging:
        writer = df.write.mode("append").options(**CSV_OPTIONS)
        writer.csv(staging.uri, nullValue=LONE_NULL if len(df.columns) == 1 else "")
        parts = _list_part_files(staging)
        staged_name = (
            parts[0].base_name
            if len(parts) == 1
            else _concatenate_parts(df.sparkSession, staging, parts)
        )
        part_name = _prepare_target_part(
            folder, root / SUPERSEDED_FOLDER / f"{name}-{uuid.uuid4().hex}"
        )
        _invalidate_checksum(folder, part_name)
        (staging / staged_name).move_to(folder / part_name)


def _list_part_files(folder: Location) -> list[FileInfo]:
    """List part files in partition order, allowing for partition numbers of different widths."""
    parts = (
        child
        for child in folder.children()
        if not child.base_name.startswith(("_", "."))
    )
    return sorted(parts, key=lambda part: (len(part.base_name), part.base_name))


def _concatenate_parts(
    spark: SparkSession, folder: Location, parts: list[FileInfo]
) -> str:
    """Concatenate `parts` into one file in `folder`, keeping only the first header, and return its name."""
    header_bytes = _get_header_size(folder / parts[0].base_name)
    ranges = [
        {
            "path": part.base_name,
            "start": header_bytes if index else 0,
            "stop": part.size,
        }
        for index, part in enumerate(parts)
    ]
    ranges_df = spark.createDataFrame(
        pa.table({"target": [_JOINED_NAME], "ranges": [ranges]})
    )
    assemble_files(ranges_df, folder, folder)
    return _JOINED_NAME


def _get_header_size(part: Location) -> int:
    """Return the header size in bytes, allowing for quoted newlines in column names."""
    with io.BufferedReader(part.open()) as file:
        header = file.readline()
        while header.count(b'"') % 2 and (line := file.readline()):
            header += line
    return len(header)


def _prepare_target_part(folder: Location, archive: Location) -> str:
    """Return the target file name, reusing the existing part file's name so the replacement is atomic.

    Multiple part files, which only other writers produce, cannot be replaced atomically and are archived.
    """
    parts = _list_part_files(folder)
    if len(parts) == 1 and parts[0].is_file and parts[0].extension == "csv":
        return parts[0].base_name
    for part in parts:
        (folder / part.base_name).move_to(archive / part.base_name)
    return _PART_NAME


def _invalidate_checksum(folder: Location, part_name: str) -> None:
    """Truncate any stale checksum file left by Spark's writer, since it would fail every read."""
    if (folder / f".{part_name}.crc").exists():
        folder.write(f".{part_name}.crc", [])
