"""Scans an explicit list of files with Spark's built-in readers, regardless of file name."""

import posixpath
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, regexp_replace, unhex

from ledgerflow.functions.paths import relative_path
from ledgerflow.locations import Location, resolve_location
from ledgerflow.session import new_scratch_path
from ledgerflow.sinks.named_files import assemble_files, whole_file_range

# Suffixes that make Spark decompress a file or skip it as an in-progress copy.
_COMPRESSED_SUFFIXES = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_COPYING_SUFFIX = "._COPYING_"


def scan_paths(
    spark: SparkSession,
    root: Location,
    paths: Iterable[str],
    load: Callable[[list[str]], DataFrame],
) -> DataFrame:
    """Read the files at `paths` using `load`, adding each row's source `path` and file `metadata`.

    Duplicate paths are read once, and a missing file raises an error. Files that Spark would skip,
    decompress or reject because of their names are read from safely named copies in the shared folder.
    """

    def load_with_metadata(
        folder: Location, patterns: list[str], resolve_path: Callable[[Column], Column]
    ) -> DataFrame:
        name = relative_path(col("_metadata.file_path"), folder.depth)
        return load(patterns).select(
            "*", resolve_path(name).alias("path"), col("_metadata").alias("metadata")
        )

    paths = sorted(set(paths))
    df = load_with_metadata(
        root,
        [(root / path).pattern for path in paths if _is_directly_readable(path)],
        lambda name: name,
    )
    if files_to_copy := [
        (path, (root / path).length(), _encode_path(path))
        for path in paths
        if not _is_directly_readable(path)
    ]:
        staging = resolve_location(spark, new_scratch_path(spark, "copies"))
        listing = spark.createDataFrame(
            files_to_copy, "path string, length long, target string"
        )
        assemble_files(
            listing.withColumn("ranges", array(whole_file_range())), root, staging
        )
        df = df.union(
            load_with_metadata(
                staging,
                [(staging / name).pattern for *_, name in files_to_copy],
                _decode_path,
            )
        )
    return df


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers would silently skip this file."""
    return posixpath.basename(path).startswith(("_", ".")) or path.endswith(
        _COPYING_SUFFIX
    )


def _is_directly_readable(path: str) -> bool:
    return not (
        is_hidden(path) or ":" in path or path.lower().endswith(_COMPRESSED_SUFFIXES)
    )


def _encode_path(path: str) -> str:
    """Hex-encode the path, splitting it into segments that fit file system name length limits."""
    return path.encode().hex("/", -100) + ".txt"


def _decode_path(name: Column) -> Column:
    return unhex(regexp_replace(name, "[^0-9a-f]", "")).cast("string")
