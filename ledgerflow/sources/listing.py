"""Distributed file listings as DataFrames, and immutable sets of input files."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ledgerflow.locations import Location, PathLike, resolve_location
from ledgerflow.schemas import LISTING
from ledgerflow.session import materialise_checkpoint

# Spark's readers take paths as a list, so paths are passed in pages of roughly this size.
PAGE_FILES = 100_000

_ENTRIES_PER_BATCH = 10_000

# During listing, a null length marks a folder that has not been expanded yet.
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "length": pa.int64(),
        "modification_time": pa.timestamp("us", "UTC"),
    }
)


@dataclass(frozen=True)
class FileSet:
    """A materialised listing of files under `root`, with their `path` and `length` at listing time.

    A folder can change while a job runs. Materialising the listing ensures every step sees the same files.
    """

    root: Location
    files: DataFrame
    n_files: int

    @classmethod
    def of(cls, root: PathLike, listing: DataFrame) -> "FileSet":
        """Create a file set by checkpointing a listing whose paths are relative to `root`."""
        return cls.fixed(root, materialise_checkpoint(listing.select("path", "length")))

    @classmethod
    def fixed(cls, root: PathLike, listing: DataFrame) -> "FileSet":
        """Create a file set from an already materialised listing, skipping the checkpoint in `of`."""
        return cls(
            resolve_location(listing.sparkSession, root),
            listing.select("path", "length"),
            listing.count(),
        )

    def where(self, condition: Column) -> "FileSet":
        """Filter the files by `condition`. `n_files` is not recomputed and becomes an upper bound."""
        return replace(self, files=self.files.where(condition))

    def pages(self) -> list["FileSet"]:
        """Split the files into one or more pages of up to roughly `PAGE_FILES` each."""
        conditions = self.page_conditions()
        page_template = replace(self, n_files=math.ceil(self.n_files / len(conditions)))
        return [page_template.where(condition) for condition in conditions]

    def page_conditions(self) -> list[Column]:
        """Return one hash-bucket predicate per page, usable on any DataFrame with a `path` column."""
        n_pages = max(math.ceil(self.n_files / PAGE_FILES), 1)
        return [
            expr(f"pmod(xxhash64(path), {n_pages}) = {page}") for page in range(n_pages)
        ]

    def scanned(
        self, scan: Callable[[SparkSession, Location, list[str]], DataFrame]
    ) -> DataFrame:
        """Call `scan` with the root and each page's paths, and union the results."""
        path_pages = (
            [file.path for file in page.files.collect()] for page in self.pages()
        )
        return reduce(
            DataFrame.union,
            (scan(self.files.sparkSession, self.root, paths) for paths in path_pages),
        )


def repartition_file_tasks(file_tasks: DataFrame, key: str) -> DataFrame:
    """Repartition rows that each represent a file operation; Spark would consider them too small to split."""
    return file_tasks.repartition(
        file_tasks.sparkSession.sparkContext.defaultParallelism, key
    )


def list_files(
    spark: SparkSession, root: PathLike, folder: str = "", spread_levels: int = 2
) -> DataFrame:
    """Recursively list the files under `root`, or under its subfolder `folder`, without opening them.

    Returns `path` (relative to `root`), `length` and `modification_time`; a missing folder yields no rows.
    Spark's built-in listing would skip empty files and names starting with `_` or `.`. Subfolders in
    the first `spread_levels` levels are distributed across tasks, which then traverse their subtrees.
    """
    # Spark estimates this one-row RDD as very large, so it never broadcasts a listing without runtime statistics.
    seed_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(0,)], 1), "tick int"
    )
    return _list_files_per_row(
        seed_df, resolve_location(spark, root), folder, spread_levels
    )


def stream_listings(
    spark: SparkSession, root: PathLike, folder: str = "", spread_levels: int = 2
) -> DataFrame:
    """Return a stream in which each micro-batch contains the current `list_files` result.

    Spark's file source would skip the same names as its built-in listing. It also keeps every path it
    has seen in driver memory, and takes quadratic time on names containing brackets.
    """
    rate_stream = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return _list_files_per_row(
        rate_stream, resolve_location(spark, root), folder, spread_levels
    )


def _list_files_per_row(
    rows: DataFrame, root: Location, folder: str, spread_levels: int
) -> DataFrame:
    entries = rows.select(lit(folder).alias("path")).to(LISTING)
    for _ in range(spread_levels):
        expanded = entries.mapInArrow(partial(_expand_folders, root, False), LISTING)
        entries = repartition_file_tasks(expanded, "path")
    return entries.mapInArrow(partial(_expand_folders, root, True), LISTING)


def _expand_folders(
    root: Location, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.cast(_ENTRY_SCHEMA)
        yield batch.filter(batch["length"].is_valid())
        folders = batch["path"].filter(batch["length"].is_null()).to_pylist()
        entries = _walk(root, folders, recursive)
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)


def _walk(root: Location, folders: list[str], recursive: bool) -> Iterator[dict]:
    while folders:
        folder = folders.pop()
        for child in (root / folder if folder else root).paged_children(
            _ENTRIES_PER_BATCH
        ):
            path = f"{folder}/{child.base_name}" if folder else child.base_name
            if child.is_file:
                mtime_us = child.mtime_ns // 1000
                yield {
                    "path": path,
                    "length": child.size,
                    "modification_time": mtime_us,
                }
            elif child.type != pa.fs.FileType.Directory:
                continue
            elif recursive:
                folders.append(path)
            else:
                yield {"path": path}
