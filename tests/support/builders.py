"""Helpers for building small tables and files and injecting failures. All test data is synthetic."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerflow.plans.store import Store
from ledgerflow.schemas import LANDED_TRANSACTION, SENDER, STANDARD_HEADER, TRANSACTION


class SimulatedCrash(Exception):
    """Raised to simulate a job terminating abruptly."""


def utc(*parts: int) -> datetime:
    """Build a UTC datetime from year, month, day and optional time components."""
    return datetime(*parts, tzinfo=timezone.utc)


def make_transactions(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build landed transactions from partial rows; `sender` is an alias for the sender name column."""
    defaults = {"path": "datas/data_0.csv", "landed_at": utc(2024, 1, 1)}
    merged_rows = ({**defaults, SENDER: row.get("sender"), **row} for row in rows)
    values = [
        tuple(row.get(name) for name in LANDED_TRANSACTION.names) for row in merged_rows
    ]
    return spark.createDataFrame(values, LANDED_TRANSACTION)


def make_transactions_from_amounts(
    spark: SparkSession, amounts: Mapping[str | None, Iterable[float | None]]
) -> DataFrame:
    """Build landed transactions from a mapping of sender to amounts."""
    rows = (
        {"sender": sender, "amount": amount}
        for sender in amounts
        for amount in amounts[sender]
    )
    return make_transactions(spark, rows)


def make_csv_text(*rows: tuple[str, object], header: str = STANDARD_HEADER) -> str:
    """Build transaction CSV text from (sender, amount) pairs."""
    records = (
        f"{txn_id},{sender},{amount},,,,"
        for txn_id, (sender, amount) in enumerate(rows, 1)
    )
    return "".join(f"{line}\n" for line in (header, *records))


def get_local_folder(location: Store | Path) -> Path:
    """Return a store's local root folder, or the given path unchanged."""
    return Path(location.root.path) if isinstance(location, Store) else location


def write_files(location: Store | Path, contents: Mapping[str, str | bytes]) -> None:
    """Write each file's content to its relative path, without newline translation."""
    for name, content in contents.items():
        path = get_local_folder(location) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)


def read_files(location: Store | Path, folder: str = "") -> dict[str, str]:
    """Return the text of every file under a folder, keyed by relative path."""
    root = get_local_folder(location) / folder
    files = (path for path in root.rglob("*") if path.is_file())
    return {
        str(p.relative_to(root)): p.read_bytes().decode(errors="surrogateescape")
        for p in files
    }


def make_parquet_bytes(rows: Iterable[Mapping], rows_per_group: int = 1000) -> bytes:
    """Serialize transaction rows to Parquet bytes."""
    buffer = pa.BufferOutputStream()
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(TRANSACTION))
    pq.write_table(table, buffer, row_group_size=rows_per_group)
    return buffer.getvalue().to_pybytes()


@contextmanager
def stopping_at(target: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch a function to raise `SimulatedCrash` instead of running on the given call (1-based)."""
    original = getattr(target, name)
    call_counter = iter(range(1, 1000))

    def call_or_crash(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise SimulatedCrash(f"stopped at {name}")
        return original(*args, **kwargs)

    with mock.patch.object(target, name, call_or_crash):
        yield


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_split_size_config(max_bytes: int) -> dict[str, str]:
    """Return the Spark config that limits input splits to `max_bytes`."""
    return {"spark.sql.files.maxPartitionBytes": str(max_bytes)}


# Small inputs would otherwise be coalesced into one partition, hiding cross-partition bugs.
MANY_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}
