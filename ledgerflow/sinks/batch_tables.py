"""Tables updated in numbered batches with atomic, exactly-once commits.

A batch writes its rows to new folders using Spark's standard writers, then commits by replacing a
small manifest that lists every table's current folders. Readers go through the manifest, so they never
see a partial batch and multi-table updates are atomic. Only one writer is supported at a time.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StructType

from ledgerflow.locations import PathLike, resolve_location
from ledgerflow.session import create_empty_dataframe
from ledgerflow.sources.listing import list_files

_MANIFEST = "manifest.json"
_EMPTY_ID_SET = {"all_done_below": 0, "also_done": []}


@dataclass(frozen=True)
class Table:
    """A table's storage definition. A `batch_id` column, if present, is populated by each batch.

    Attributes:
        partition_by: Partition column, stored as one folder per value.
        resolve: Enables merge-on-read upserts by reducing all stored versions of each key to the
            current one. Upsert cost then scales with batch size rather than table size.
        merge_every: Number of same-generation writes to compact into one write of the next
            generation. This keeps the folder count logarithmic in the number of batches.
    """

    name: str
    schema: StructType
    format: str = "parquet"
    partition_by: str | None = None
    resolve: Callable[[DataFrame], DataFrame] | None = None
    merge_every: int = 16


class BatchTables:
    """A group of tables that share a root folder and a sequence of batch ids."""

    def __init__(self, spark: SparkSession, root: PathLike):
        self.spark = spark
        self.root = resolve_location(spark, root)

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the last committed batch; empty if nothing has been written."""
        return self.scan(table, self._manifest()["tables"].get(table.name, []))

    def read_since(self, table: Table, batch_id: int) -> DataFrame:
        """Read the rows appended by batch `batch_id` or later, without scanning older folders."""
        writes = self._manifest()["tables"].get(table.name, [])
        recent_writes = [write for write in writes if write["batch_id"] >= batch_id]
        return self.scan(table, recent_writes).where(col("batch_id") >= batch_id)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is already committed, in which case a replay must be skipped."""
        return _has_id(self._manifest(), batch_id)

    def next_batch_id(self) -> int:
        """Return the highest committed batch id plus one.

        A job that gets its id before deciding what to write fails if another job commits that id first.
        """
        manifest = self._manifest()
        return max([manifest["all_done_below"] - 1, *manifest["also_done"]]) + 1

    def last_change(self, table: Table) -> int | None:
        """Return the id of the latest batch that wrote to the table, or None if there is none."""
        writes = self._manifest()["tables"].get(table.name)
        return writes[-1]["batch_id"] if writes else None

    def superseded_files(self) -> DataFrame:
        """List the files left by overwritten, compacted and failed writes. This module never deletes them."""
        tables = self._manifest()["tables"].values()
        live_folders = [
            f"{name}/"
            for writes in tables
            for write in writes
            for name in write["folders"]
        ]
        folder = regexp_extract("path", r"\A(.*?/version=[^/]*/)", 1)
        return list_files(self.spark, self.root).where(~folder.isin("", *live_folders))

    @contextmanager
    def batch(self, batch_id: int | None = None) -> Iterator["Batch"]:
        """Open a batch (the next one by default) and commit it if the block exits without error."""
        batch_id = self.next_batch_id() if batch_id is None else batch_id
        if batch_id < 0 or self.has_batch(batch_id):
            raise ValueError(f"batch id {batch_id} is not free in {self.root.uri}")
        base_manifest = self._manifest()
        batch = Batch(
            self,
            batch_id,
            deepcopy(base_manifest["tables"]),
            dict(base_manifest.get("appends", {})),
        )
        yield batch

        new_manifest = {
            **_add_id(base_manifest, batch_id),
            "tables": batch.writes,
            "appends": batch.appends,
        }
        if self._manifest() != base_manifest:
            raise RuntimeError(
                f"another writer changed {self.root.uri} during batch {batch_id}"
            )
        self.root.write_json(_MANIFEST, new_manifest)

    def append_once(self, table: Table, df: DataFrame, append_id: int) -> None:
        """Idempotently append `df` in its own batch, skipping an `append_id` already applied to the table.

        Append ids are assigned by the caller, scoped to the table and independent of batch ids.
        """
        if append_id < 0:
            raise ValueError("an append's id cannot be negative")
        batch_id = self.next_batch_id()
        seen_ids = self._manifest().get("appends", {}).get(table.name, _EMPTY_ID_SET)
        if not _has_id(seen_ids, append_id):
            with self.batch(batch_id) as batch:
                batch.append(table, df, append_id)
                batch.appends[table.name] = _add_id(seen_ids, append_id)

    def scan(self, table: Table, writes: list[dict]) -> DataFrame:
        """Read the rows from the given writes, applying the table's `resolve` function if set."""
        folders = [
            (self.root / folder).pattern
            for write in writes
            for folder in write["folders"]
        ]
        if not folders:
            return create_empty_dataframe(self.spark, table.schema)
        reader = (
            self.spark.read.format(table.format)
            .schema(table.schema)
            .option("lineSep", "\n")
        )
        df = reader.option("basePath", (self.root / table.name).uri).load(folders)
        df = df.select(*table.schema.names)
        return table.resolve(df).select(*table.schema.names) if table.resolve else df

    def _manifest(self) -> dict:
        if not (self.root / _MANIFEST).exists():
            return {**_EMPTY_ID_SET, "tables": {}}
        return (self.root / _MANIFEST).read_json()


class Batch:
    """The writes of one uncommitted batch. Different tables may be written from different threads."""

    def __init__(
        self,
        tables: BatchTables,
        batch_id: int,
        writes: dict[str, list[dict]],
        appends: dict,
    ):
        self._tables = tables
        self.id = batch_id
        self.writes = writes
        self.appends = appends

    def read(self, table: Table) -> DataFrame:
        """Read the table, including this batch's uncommitted writes."""
        return self._tables.scan(table, self.writes.get(table.name, []))

    def append(
        self, table: Table, df: DataFrame, batch_id_override: int | None = None
    ) -> None:
        """Append `df`. This acts as an upsert if the table has a `resolve` function."""
        self.writes.setdefault(table.name, []).append(
            self._write(table, self._stamped(df, batch_id_override))
        )
        self._merge_newest(table)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table's current contents."""
        self.writes[table.name] = [self._write(table, self._stamped(df))]

    def clear(self, table: Table) -> None:
        """Truncate the table, recording this batch as its last change."""
        self.writes[table.name] = [
            {"batch_id": self.id, "generation": 0, "folders": []}
        ]

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        new_write = self._write(table, self._stamped(df))
        replaced_partitions = {dirname(folder) for folder in new_write["folders"]}
        existing_writes = self.writes.get(table.name, [])
        for write in existing_writes:
            write["folders"] = [
                folder
                for folder in write["folders"]
                if dirname(folder) not in replaced_partitions
            ]
        self.writes[table.name] = [
            write for write in existing_writes if write["folders"]
        ] + [new_write]

    def _merge_newest(self, table: Table) -> None:
        """Compact the last `merge_every` writes for as long as they share a generation.

        Generations are non-increasing along the list, so one compaction can cascade into the next.
        """
        writes = self.writes[table.name]
        merge_factor = table.merge_every
        while (
            len(writes) >= merge_factor
            and writes[-merge_factor]["generation"] == writes[-1]["generation"]
        ):
            df = self._tables.scan(table, writes[-merge_factor:])
            if table.format == "text":
                df = df.withColumn("place", build_write_order_key()).sort("place")
            else:
                df = df.hint("rebalance")
            writes[-merge_factor:] = [
                self._write(table, df, writes[-1]["generation"] + 1)
            ]

    def _stamped(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        return df.withColumn(
            "batch_id", lit(self.id if batch_id is None else batch_id).cast("long")
        )

    def _write(self, table: Table, df: DataFrame, generation: int = 0) -> dict:
        """Write `df` to uniquely versioned folders to avoid collisions with earlier attempts."""
        version = f"b{self.id:08d}-{uuid.uuid4().hex[:12]}"
        root = self._tables.root
        df = df.select(*table.schema.names)
        if table.partition_by is None:
            folders = [f"{table.name}/version={version}"]
            df.write.format(table.format).save((root / folders[0]).uri)
        else:
            # Rebalancing coalesces a small partition into one file and splits a large one into many.
            df = df.hint("rebalance", table.partition_by).withColumn(
                "version", lit(version)
            )
            writer = df.write.format(table.format).partitionBy(
                table.partition_by, "version"
            )
            writer.mode("append").save((root / table.name).uri)
            partitions = (child.base_name for child in (root / table.name).children())
            folders = sorted(
                f"{table.name}/{name}/version={version}" for name in partitions
            )
            folders = [folder for folder in folders if (root / folder).exists()]
        return {"batch_id": self.id, "generation": generation, "folders": folders}


def build_write_order_key() -> Column:
    """Build a sort key that restores a text scan's write order, relying on batch ids in folder names."""
    return struct(
        input_file_name(), input_file_block_start(), monotonically_increasing_id()
    )


def _has_id(id_set: dict, candidate_id: int) -> bool:
    return (
        candidate_id < id_set["all_done_below"] or candidate_id in id_set["also_done"]
    )


def _add_id(id_set: dict, new_id: int) -> dict:
    committed_ids = {*id_set["also_done"], new_id}
    low_watermark = id_set["all_done_below"]
    while low_watermark in committed_ids:
        committed_ids.remove(low_watermark)
        low_watermark += 1
    return {"all_done_below": low_watermark, "also_done": sorted(committed_ids)}
