"""Tests for streaming queries with incremental input, restarts and mid-batch failures.

All transactions, files and log lines are synthetic.
"""

import math
import os
import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerflow.locations import Location
from ledgerflow.plans.process import read_processed_file_summaries
from ledgerflow.schemas import LANDED_TRANSACTION, LISTING, LOG_LINE, SUMMARY
from ledgerflow.streaming import files
from ledgerflow.streaming.files import watch_inbox, watch_store
from ledgerflow.streaming.monitoring import ErrorRates, OverdueFiles
from ledgerflow.streaming.outputs import read_stream
from ledgerflow.streaming.transactions import (
    AmountAlerts,
    DailyTotals,
    DistinctTransactions,
    RunningStats,
)
from tests.support.builders import (
    make_csv_text,
    get_local_folder,
    make_parquet_bytes,
    read_files,
    stopping_at,
    make_transactions,
    utc,
    write_files,
)
from tests.support.compare import assert_same_rows


def backdate_files(folder: Path) -> None:
    for path in folder.rglob("*"):
        os.utime(path, (86_400, 86_400))


def drain_with_crashes(start_query, checkpoint_dir: Path) -> None:
    """Drain the stream, simulating a crash before a batch is stored and another before its checkpoint commit."""
    with pytest.raises(StreamingQueryException, match="stopped at"), stopping_at(
        Location, "write_json"
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()
    last_batch_id = max(
        int(path.name)
        for path in checkpoint_dir.glob("commits/[0-9]*")
        if path.name.isdigit()
    )
    for path in checkpoint_dir.glob("commits/*"):
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()
    start_query().awaitTermination()


@pytest.fixture
def follow(spark, tmp_path):
    def run_batches(table, first_batch: list[dict], second_batch: list[dict]):
        def start_query():
            return table.start(
                read_stream(spark, tmp_path / "in", LANDED_TRANSACTION), None
            )

        make_transactions(spark, first_batch).write.parquet(str(tmp_path / "in/first"))
        start_query().awaitTermination()
        make_transactions(spark, second_batch).write.parquet(
            str(tmp_path / "in/second")
        )
        backdate_files(tmp_path / "in/second")
        drain_with_crashes(start_query, tmp_path / "out/checkpoint")
        return table.read()

    return run_batches


def test_running_stats(spark, tmp_path, follow):
    first_batch = [{"amount": 1e9 + 1}, {"sender": "quiet", "amount": None}]
    second_batch = [{"amount": 1e9 + 2}, {"amount": 1e9 + 3}]
    assert_same_rows(
        follow(RunningStats(spark, tmp_path / "out"), first_batch, second_batch),
        [(None, 1e9 + 2, 1.0, 3e9 + 6, 3), ("quiet", None, None, None, 0)],
    )


def test_late_row_updates_total_for_its_booking_date(spark, tmp_path, follow):
    first_batch = [
        {"booked_at": utc(2020, 1, 1), "amount": 1.0},
        {"booked_at": utc(2024, 1, 1)},
    ]
    second_batch = [{"booked_at": utc(2020, 1, 1, 23), "amount": 2.0}, {"amount": 4.0}]
    assert_same_rows(
        follow(DailyTotals(spark, tmp_path / "out"), first_batch, second_batch),
        [(None, date(2020, 1, 1), 2, 2, 3.0), (None, date(2024, 1, 1), 1, 0, None)],
    )


def test_deduplicates_across_restarts(spark, tmp_path, follow):
    rows = [
        {"txn_id": 1, "amount": math.nan},
        {"txn_id": 2, "amount": 0.0},
        {"amount": 9.0},
    ]
    second_batch = [{**row, "path": "again"} for row in rows] + [
        {"txn_id": 2, "amount": -0.0},
        {"txn_id": 2},
    ]
    deduplicated_df = follow(
        DistinctTransactions(spark, tmp_path / "out"), rows * 2, second_batch
    )
    assert_same_rows(
        deduplicated_df.select("txn_id", "amount"),
        [(1, math.nan), (2, 0.0), (2, None), *[(None, 9.0)] * 3],
    )


def test_deduplication_preserves_values_and_stores_only_digests_in_state(
    spark, tmp_path, follow
):
    rows = [
        {"txn_id": 1, "amount": -0.0, "memo": "x" * 10_000},
        {"txn_id": 1, "memo": ""},
        {"txn_id": 1},
    ]
    deduplicated_df = follow(
        DistinctTransactions(spark, tmp_path / "out"), rows, [rows[0] | {"amount": 0.0}]
    )
    assert sorted(repr(row.amount) for row in deduplicated_df.collect()) == [
        "-0.0",
        "None",
        "None",
    ]
    state_df = spark.read.format("statestore").load(str(tmp_path / "out/checkpoint"))
    assert [list(map(len, row.key)) for row in state_df.collect()] == [[32]] * 3


def test_alerts_are_emitted_exactly_once(spark, tmp_path, follow):
    baselines = [
        (None, 10.0, 2.0, 100.0, 10),
        ("few", 10.0, 2.0, 90.0, 9),
        ("flat", 1.0, 0.0, 50.0, 50),
    ]
    alerts = AmountAlerts(spark, tmp_path / "out")
    alerts.set_baselines(spark.createDataFrame(baselines, SUMMARY))
    first_batch = [
        {"sender": sender, "amount": 20.0}
        for sender in (None, None, "few", "flat", "new")
    ]
    second_batch = [{"amount": amount} for amount in (2.0, 16.0, math.inf, None)]
    assert_same_rows(
        follow(alerts, first_batch, second_batch).select("z_score"),
        [(5.0,), (5.0,), (-4.0,)],
    )


def test_error_rates_include_late_log_lines(spark, tmp_path):
    rates = ErrorRates(spark, tmp_path / "out")

    def start_query():
        return rates.start(read_stream(spark, tmp_path / "log", LOG_LINE, "text"), None)

    write_files(
        tmp_path, {"log/1": "2024-01-01 12:45:00 (utc) :: a :: PROCESSED\nnoise\n"}
    )
    start_query().awaitTermination()
    write_files(tmp_path, {"log/2": "2024-01-01 12:14:59 (utc) :: b :: ERROR\n"})
    drain_with_crashes(start_query, tmp_path / "out/checkpoint")
    expected = [(utc(2024, 1, 1, 11, minute), 0, 1, 1.0) for minute in (15, 30, 45)]
    expected += [(utc(2024, 1, 1, 12, minute), 1, 0, 0.0) for minute in (15, 30, 45)]
    assert_same_rows(rates.read(), [*expected, (utc(2024, 1, 1, 12), 1, 1, 0.5)])


@pytest.mark.parametrize("log_first", [False, True])
def test_detects_overdue_files_regardless_of_stream_arrival_order(
    spark, tmp_path, log_first
):
    landed_at = utc(2024, 1, 1, 12, 10, 0)
    overdue = OverdueFiles(spark, tmp_path / "out")
    log_times = {
        "early": "12:09:59",
        "at once": "12:10:00",
        "just": "12:25:00",
        "late": "12:25:01",
    }
    paths = [*(f"datas/{name}" for name in (*log_times, "never")), "elsewhere/never"]
    objects_df = spark.createDataFrame(
        [(p, 1, landed_at.replace(microsecond=9)) for p in paths], LISTING
    )
    log = "".join(
        f"2024-01-01 {time} (utc) :: datas/{name} :: ERROR\n"
        for name, time in log_times.items()
    )
    input_writers = [
        lambda: objects_df.write.mode("append").parquet(str(tmp_path / "objects")),
        lambda: write_files(tmp_path, {"log/1": log}),
    ]

    def start_query():
        listings_df = read_stream(spark, tmp_path / "objects", LISTING)
        return overdue.start(
            listings_df, read_stream(spark, tmp_path / "log", LOG_LINE, "text"), None
        )

    for folder in ("objects", "log"):
        (tmp_path / folder).mkdir()
    input_writers[log_first]()
    start_query().awaitTermination()
    input_writers[not log_first]()
    drain_with_crashes(start_query, tmp_path / "out/checkpoint")
    assert_same_rows(
        overdue.read(),
        [(f"datas/{name}", landed_at) for name in ("early", "late", "never")],
    )


def test_inbox_watcher_ingests_each_path_once_including_old_and_hidden_files(
    store, tmp_path
):
    def start_query():
        return watch_inbox(store, tmp_path / "inbox", poll_seconds=None)

    checkpoint_dir = get_local_folder(store) / "state/ingestion/checkpoint"
    write_files(tmp_path / "inbox", {"a.csv": "h\n1\n"})
    drain_with_crashes(start_query, checkpoint_dir)
    write_files(
        tmp_path / "inbox",
        {"sub/.b.csv": "h\n2\n", "sub/_c.parquet": make_parquet_bytes([{}])},
    )
    backdate_files(tmp_path / "inbox")
    drain_with_crashes(start_query, checkpoint_dir)
    assert read_files(store, "datas") == {
        "data_0.csv": "h\n1\n",
        "data_1.csv": "h\n2\n",
        "data_2.csv": make_csv_text() + ",,,,,,\n",
    }


def test_store_watcher_counts_replayed_batch_once(store):
    def start_query():
        return watch_store(store, poll_seconds=None)

    write_files(store, {"datas/a.csv": make_csv_text(("a", 1))})
    start_query().awaitTermination()
    write_files(store, {"datas/b.csv": make_csv_text(("a", 3)), "datas/empty.csv": ""})
    backdate_files(get_local_folder(store) / "datas")
    drain_with_crashes(
        start_query, get_local_folder(store) / "state/processing/checkpoint"
    )
    assert_same_rows(store.summary(), [("a", 2.0, math.sqrt(2), 4.0, 2)])
    assert_same_rows(
        read_processed_file_summaries(store).select("path", "sum_amount"),
        [("datas/a.csv", 1.0), ("datas/b.csv", 3.0)],
    )
    assert_same_rows(
        store.activity_log().select("message"), [("PROCESSED",)] * 2 + [("ERROR",)]
    )


def test_inbox_and_store_watchers_poll_concurrently(store, tmp_path):
    queries = watch_inbox(store, tmp_path / "inbox", poll_seconds=0.5), watch_store(
        store, poll_seconds=0.5
    )
    try:
        for count in (1, 2):
            write_files(tmp_path / "inbox", {"upload": make_csv_text(("a", 1))})
            (tmp_path / "inbox/upload").rename(tmp_path / f"inbox/{count}.csv")
            deadline = time.monotonic() + 120
            while store.ledger_entries("processed").count() < count:
                assert time.monotonic() < deadline and all(
                    query.isActive for query in queries
                )
                time.sleep(0.2)
    finally:
        for query in queries:
            query.stop()
    assert_same_rows(store.summary(), [("a", 1.0, 0.0, 2.0, 2)])


def test_store_watcher_skips_processing_when_nothing_changed(store):
    with stopping_at(files, "process_pending", call=2):
        query = watch_store(store, poll_seconds=0.1)
        deadline = time.monotonic() + 120
        try:
            while len(query.recentProgress) < 3:
                assert time.monotonic() < deadline and query.isActive
                time.sleep(0.2)
        finally:
            query.stop()
