"""Tests for incrementally loaded warehouse tables."""

import math
from datetime import date
from itertools import permutations

import pytest

from ledgerflow.plans import warehouse
from ledgerflow.schemas import STANDARD_HEADER
from tests.support.builders import read_files, make_transactions, utc, write_files
from tests.support.compare import assert_same_rows


def test_compaction_loads_each_valid_file_once(spark, store, tmp_path):
    # Synthetic files; the second contains a malformed record.
    valid_csv = f"{STANDARD_HEADER}\n1,a,2,,,2024-01-01 00:30:00,\n1,a,2,,,2024-01-01 00:30:00,\n,,,,,,\n"
    write_files(store, {"datas/a.csv": valid_csv, "datas/b.csv": valid_csv + "cut off"})
    table = warehouse.CompactedTransactions(spark, tmp_path / "table")
    assert [table.load(store), table.load(store)] == [2, 0]
    write_files(store, {"datas/copy.csv": valid_csv})
    assert table.load(store) == 1
    assert_same_rows(
        table.control_totals(),
        [(date(2024, 1, 1), 4, 2, 4, 8.0), (None, 2, 2, 0, None)],
    )
    partition_files = read_files(tmp_path / "table/transactions/booked_day=2024-01-01")
    assert sum(name.endswith(".parquet") for name in partition_files) == 2


@pytest.mark.parametrize("order", list(permutations(range(2))))
def test_upsert_keeps_latest_version_regardless_of_batch_order(spark, tmp_path, order):
    latest_landed_at = utc(2024, 2, 1)
    batches = [
        [
            {"txn_id": 1, "amount": 5.0},
            {"txn_id": 2, "amount": math.nan},
            {"amount": 7.0},
        ],
        [
            {"txn_id": 1, "landed_at": latest_landed_at},
            {"txn_id": 2, "amount": math.inf},
            {"txn_id": 3},
        ],
    ]
    table = warehouse.LatestTransactions(spark, tmp_path)
    for batch_id in (*order, *order):
        table.load(make_transactions(spark, batches[batch_id]), batch_id)
    assert_same_rows(
        table.read().select("txn_id", "amount"), [(1, None), (2, math.nan), (3, None)]
    )
    assert_same_rows(table.read_without_id().select("amount"), [(7.0,)])


def test_late_rows_rewrite_only_affected_month_partitions(spark, tmp_path):
    january = utc(2024, 1, 31, 23, 59)
    february = utc(2024, 2, 1)
    first_batch = [
        {"booked_at": time, "amount": 1.0} for time in (january, february, None)
    ]
    second_batch = [{"booked_at": time, "amount": 3.0} for time in (january, None)]
    table = warehouse.MonthlySummaries(spark, tmp_path)
    table.load(make_transactions(spark, first_batch), 0)
    february_files = read_files(tmp_path / "months/booked_month=2024-02-01")
    for _ in range(2):
        table.load(make_transactions(spark, second_batch), 1)
    assert_same_rows(
        table.read(),
        [
            (None, date(2024, 1, 1), 2.0, math.sqrt(2), 4.0, 2),
            (None, date(2024, 2, 1), 1.0, None, 1.0, 1),
            (None, None, 2.0, math.sqrt(2), 4.0, 2),
        ],
    )
    assert (
        february_files
        and read_files(tmp_path / "months/booked_month=2024-02-01") == february_files
    )


def test_later_batches_merge_into_stored_sketches(spark, tmp_path):
    table = warehouse.ActiveSenders(spark, tmp_path)
    day = utc(2024, 1, 2)
    for batch_id, names in (
        (0, ["", "a"]),
        (1, ["a", "b", None]),
        (1, ["a", "b", None]),
    ):
        table.load(
            make_transactions(
                spark, [{"sender": name, "booked_at": day} for name in names]
            ),
            batch_id,
        )
    assert_same_rows(
        table.estimates(),
        [
            ("day", day.date(), 4, 3),
            ("month", date(2024, 1, 1), 4, 3),
            ("total", None, 4, 3),
        ],
    )
