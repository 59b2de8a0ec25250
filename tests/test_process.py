"""Test processing and repair jobs. All file contents, including malformed ones, are synthetic."""

import math

import pytest
from pyspark.sql.functions import col, lit

from ledgerflow.locations import Location
from ledgerflow.plans import process, repair, results
from ledgerflow.plans.process import (
    ProcessReport,
    ProcessSettings,
    ingest_and_process,
    process_pending,
)
from ledgerflow.plans.store import LEDGER, TEXT_LEDGERS, TEXT_LOG, Store
from ledgerflow.plans.totals import read_summary_with_history
from ledgerflow.plans.withdraw import withdraw_files
from ledgerflow.schemas import STANDARD_HEADER, SUMMARY
from ledgerflow.sinks.batch_tables import Batch
from ledgerflow.sources import listing
from tests.support.builders import (
    SimulatedCrash,
    make_csv_text,
    make_transactions_from_amounts,
    read_files,
    stopping_at,
    utc,
    write_files,
)
from tests.support.compare import assert_same_rows

BATCH_ONLY = ProcessSettings(cumulative=False)
SUMMARY_HEADER = ",".join(SUMMARY.names)


def collect_totals(store) -> dict[str, tuple]:
    return {
        row[0]: (row.sum_amount, row.count_amount) for row in store.summary().collect()
    }


def assert_recorded(store, outcomes: list[tuple[str, str]]) -> None:
    assert_same_rows(store.processing.read(LEDGER).drop("batch_id"), outcomes)
    assert_same_rows(store.activity_log().select("filename", "message"), outcomes)


def test_new_store_is_empty_and_noop_run_writes_nothing(store):
    assert process_pending(store) == ProcessReport()
    assert read_files(store) == {}
    assert store.summary().isEmpty() and store.ledger_entries().isEmpty()
    assert store.activity_log().isEmpty()
    assert store.activity_log().columns == ["line_text", "ts", "filename", "message"]


def test_rejects_invalid_files_entirely_and_records_each_file_once(store, monkeypatch):
    monkeypatch.setattr(listing, "PAGE_FILES", 3)
    valid_files = {
        "datas/a;b [1].csv": make_csv_text(("a", 1), ('"two\nlines"', 2)),
        "datas/sub/_hidden.csv": make_csv_text(("a", 3), ("b", "")),
        "datas/header only.csv": make_csv_text(),
    }
    invalid_files = {
        "datas/one bad row.csv": make_csv_text(("a", 100), ("a", "oops")),
        "datas/upper.csv": make_csv_text(("a", 100), header=STANDARD_HEADER.upper()),
        "datas/junk.csv": b'PAR1\x00\xff"\xfe',
        "datas/empty.csv": "",
    }
    write_files(
        store,
        valid_files | invalid_files | {"elsewhere/a.csv": make_csv_text(("a", 100))},
    )
    assert process_pending(store) == ProcessReport(7, 4)
    assert_same_rows(
        store.summary(),
        [
            ("a", 2.0, math.sqrt(2), 4.0, 2),
            ("two\nlines", 2.0, None, 2.0, 1),
            ("b", None, None, None, 0),
        ],
    )
    assert_recorded(
        store,
        [(path, "PROCESSED") for path in valid_files]
        + [(path, "ERROR") for path in invalid_files],
    )
    assert list(read_files(store, "results")) == ["result.csv/part-00000.csv"]

    files_before = read_files(store)
    assert process_pending(store) == ProcessReport()
    assert read_files(store) == files_before


def test_files_in_text_ledgers_are_not_pending(store):
    write_files(
        store, {f"datas/{name}.csv": make_csv_text((name, 1)) for name in "abc"}
    )
    write_files(
        store,
        {
            TEXT_LEDGERS["processed"]: "datas/a.csv",
            TEXT_LEDGERS["error"]: "datas/b.csv",
        },
    )
    assert process_pending(store).n_pending == 1
    assert collect_totals(store) == {"c": (1.0, 1)}


def test_processes_nonstandard_layouts_by_column_name(store):
    write_files(
        store,
        {
            "datas/a.csv": "id,amount,account_sender_name\nx,2,a\n",
            "datas/b.csv": "id\nx\n",
        },
    )
    assert process_pending(
        store, ProcessSettings(by_column_name=True)
    ) == ProcessReport(2, 1)
    assert collect_totals(store) == {"a": (2.0, 1)}


def test_cumulative_totals_include_previous_results_and_batch_only_runs(store):
    write_files(
        store,
        {
            "previous_results/old/part-0.csv": f"{SUMMARY_HEADER}\na,500,0,1000,2\n,,,,0\n"
        },
    )
    runs = [
        (BATCH_ONLY, {"a": (1.0, 1)}),
        (ProcessSettings(), {"a": (1011.0, 4), None: (None, 0)}),
        (BATCH_ONLY, {"a": (100.0, 1)}),
    ]
    for i, (settings, expected_totals) in enumerate(runs):
        write_files(store, {f"datas/data_{i}.csv": make_csv_text(("a", 10**i))})
        process_pending(store, settings)
        assert collect_totals(store) == expected_totals
    process_pending(store)
    assert collect_totals(store) == {"a": (1111.0, 5), None: (None, 0)}


@pytest.mark.parametrize(
    "content",
    ["no result", f"{SUMMARY_HEADER}\na,1,1,much,2\n", f"{SUMMARY_HEADER}\na,1,1,2"],
)
def test_malformed_previous_results_fail_run(store, content):
    write_files(
        store,
        {
            "previous_results/part-0.csv": content,
            "datas/a.csv": make_csv_text(("a", 1)),
        },
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|has no count"):
        process_pending(store)
    assert_recorded(store, [])


@pytest.mark.parametrize(
    "stop",
    [
        *((Batch, "append", call) for call in (1, 2, 3)),
        (Batch, "replace"),
        (Store, "publish_summary"),
        (Location, "write_json"),
    ],
    ids=lambda stop: "-".join(map(str, stop[1:])),
)
def test_restart_after_crash_at_any_write_counts_files_exactly_once(store, stop):
    write_files(store, {"datas/a.csv": make_csv_text(("a", 1))})
    process_pending(store)
    write_files(store, {"datas/b.csv": make_csv_text(("a", 10))})
    with pytest.raises(SimulatedCrash), stopping_at(*stop):
        process_pending(store)
    assert_recorded(store, [("datas/a.csv", "PROCESSED")])

    write_files(store, {"datas/c.csv": make_csv_text(("a", 100))})
    assert process_pending(store).n_pending == 2
    assert collect_totals(store) == {"a": (111.0, 3)}
    assert_recorded(store, [(f"datas/{name}.csv", "PROCESSED") for name in "abc"])


def test_only_one_concurrent_run_commits(store, monkeypatch):
    def validate_after_concurrent_run(*args):
        monkeypatch.undo()
        process_pending(store)
        return process.validate_files(*args)

    write_files(store, {"datas/a.csv": make_csv_text(("a", 1))})
    monkeypatch.setattr(process, "validate_files", validate_after_concurrent_run)
    with pytest.raises(ValueError, match="not free"):
        process_pending(store)
    assert collect_totals(store) == {"a": (1.0, 1)}


def test_quarantine_records_invalid_files_once_and_leaves_valid_files_pending(store):
    write_files(store, {"datas/bad.csv": make_csv_text(('"a', 1), ('a"', 2), ("a", 3))})
    write_files(
        store, {"datas/good.csv": make_csv_text(("a", 1)), "datas/blank.csv": "\n \n"}
    )
    for _ in range(2):
        assert_same_rows(
            repair.quarantine_files(store, ProcessSettings(quoted_line_feeds=False)),
            [
                ("datas/bad.csv", True, 3, 2, "ERROR"),
                ("datas/blank.csv", False, 0, None, "ERROR"),
                ("datas/good.csv", True, 1, 0, "PROCESSED"),
            ],
        )
    assert_recorded(store, [("datas/bad.csv", "ERROR"), ("datas/blank.csv", "ERROR")])
    assert process_pending(store) == ProcessReport(1, 0)


def test_recovered_file_is_added_to_totals_once(store):
    write_files(
        store,
        {
            "datas/good.csv": make_csv_text(("a", 1)),
            "datas/bad.csv": make_csv_text(("a", "x")),
        },
    )
    write_files(
        store, {"datas/swapped.csv": "AMOUNT,note,account_sender_name\n10,,a\n20,,\n"}
    )
    process_pending(store)
    unrecoverable = ("datas/bad.csv", "ERROR", 1, None, None)
    recovered = ("datas/swapped.csv", "PROCESSED", 2, 1, 30.0)
    assert_same_rows(repair.recover_failed_files(store), [unrecoverable, recovered])
    assert_same_rows(repair.recover_failed_files(store), [unrecoverable])
    process_pending(store)
    assert collect_totals(store) == {"a": (11.0, 2), None: (20.0, 1)}

    store.publish_summary(store.summary().limit(0))
    repair.rebuild_summary_from_files(store)
    assert collect_totals(store) == {"a": (11.0, 2), None: (20.0, 1)}


def test_failed_rebuild_preserves_previous_summary(spark, store):
    write_files(store, {"datas/data_0.csv": make_csv_text(("a", 1))})
    process_pending(store)
    failing_df = make_transactions_from_amounts(spark, {"a": [0.0]}).withColumn(
        "amount", 1 / col("amount")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        repair.rebuild_summary(store, failing_df, store.ledger_entries())
    assert collect_totals(store) == {"a": (1.0, 1)}


def test_processes_very_long_valid_record(store):
    write_files(
        store,
        {
            "datas/a.csv": f"{STANDARD_HEADER}\n1,a,1,,,,{'x' * 140 * 2**20}\n2,a,2,,,,\n"
        },
    )
    assert process_pending(store) == ProcessReport(1, 0)
    assert collect_totals(store) == {"a": (3.0, 2)}


@pytest.mark.parametrize(
    "stop",
    [(Location, "write_json"), (Location, "move_to", 3), (Location, "write_json", 2)],
    ids=["before the history is kept", "between the old parts", "after publishing"],
)
def test_existing_result_is_imported_once_when_first_run_crashes(store, stop):
    parts = {
        "part-0.csv": "a,5,0,500,100\ngone,1,,1,1\n",
        "part-1.csv": 'a,5,,5,1\n"",2,,2,1\n',
    }
    for name, rows in parts.items():
        write_files(store, {f"results/result.csv/{name}": f"{SUMMARY_HEADER}\n{rows}"})
    write_files(
        store, {f"datas/{name}.csv": make_csv_text(("a", 1)) for name in ("old", "new")}
    )
    write_files(store, {TEXT_LEDGERS["processed"]: "datas/old.csv"})
    with pytest.raises(SimulatedCrash), stopping_at(*stop):
        process_pending(store)
    for _ in range(2):
        process_pending(store)
    assert collect_totals(store) == {
        "a": (506.0, 102),
        "gone": (1.0, 1),
        None: (2.0, 1),
    }
    assert {
        row[0]: row.adopted_count for row in read_summary_with_history(store).collect()
    }["a"] == 101
    assert len(read_files(store, "results")) == 1


def test_first_run_crash_after_publish_does_not_import_own_result(store):
    write_files(store, {"datas/a.csv": make_csv_text(("a", 1))})
    with pytest.raises(SimulatedCrash), stopping_at(Location, "write_json", 2):
        process_pending(store)
    process_pending(store)
    assert collect_totals(store) == {"a": (1.0, 1)}


def test_malformed_published_result_fails_run_but_not_rebuild(store):
    write_files(
        store,
        {
            "results/result.csv/part-0.csv": "no result",
            "datas/a.csv": make_csv_text(("a", 1)),
        },
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        process_pending(store)
    assert read_files(store, "results") == {"result.csv/part-0.csv": "no result"}

    write_files(store, {"datas/b.csv": "amount,account_sender_name\n10,a\n"})
    write_files(store, {"datas/c.csv": make_csv_text(("a", 5), ("a", "x"))})
    write_files(
        store,
        {
            TEXT_LEDGERS["error"]: "datas/b.csv",
            TEXT_LEDGERS["processed"]: "datas/c.csv",
        },
    )
    repair.rebuild_summary_from_files(store)
    assert collect_totals(store) == {"a": (10.0, 1)}
    assert repair.recover_failed_files(store).isEmpty()
    assert process_pending(store).n_pending == 1
    assert collect_totals(store) == {"a": (11.0, 2)}


def test_withdrawn_files_are_permanently_excluded_from_totals(spark, store):
    files = {"datas/good.csv": make_csv_text(("a", 1), ("c", 5))}
    files["datas/wrong.csv"] = make_csv_text(("a", 1e300), ("b", 2))
    write_files(store, files)
    process_pending(store)
    paths = spark.createDataFrame(
        [("datas/wrong.csv",)] * 2 + [("datas/later.csv",)], "path string"
    )
    with pytest.raises(SimulatedCrash), stopping_at(Location, "write_json"):
        withdraw_files(store, paths)
    for _ in range(2):
        restated = [("a", 1, 1, 1.0, None, 1.0, 1), ("b", 1, 1, None, None, None, 0)]
        assert_same_rows(withdraw_files(store, paths), restated)
    assert collect_totals(store) == {"a": (1.0, 1), "c": (5.0, 1)}

    write_files(store, {"datas/later.csv": make_csv_text(("a", 10))})
    for job in (process_pending, repair.rebuild_summary_from_files):
        job(store)
        assert collect_totals(store) == {"a": (11.0, 2), "c": (5.0, 1)}


def test_incremental_run_resumes_from_rebuilt_summary(store):
    write_files(
        store,
        {
            "datas/old.csv": make_csv_text(("a", 1)),
            TEXT_LEDGERS["processed"]: "datas/old.csv",
        },
    )
    repair.rebuild_summary_from_files(store)
    assert_recorded(store, [])
    write_files(store, {"datas/new.csv": make_csv_text(("a", 10))})
    process_pending(store)
    assert collect_totals(store) == {"a": (11.0, 2)}


def test_rebuild_ledger_deduplicates_paths_by_last_log_line(spark, store):
    lines = [
        (1, "2024-01-02 00:00:00 (utc) :: datas/a.csv :: ERROR"),
        (2, "2024-01-01 00:00:00 (utc) :: datas/a.csv :: PROCESSED"),
        (3, "2024-01-01 00:00:00 (utc) :: datas/b.csv :: ERROR"),
    ]
    write_files(
        store, {TEXT_LEDGERS["error"]: "datas/a.csv;datas/b.csv;datas/unlogged.csv"}
    )
    for _ in range(2):
        repair.rebuild_ledger(
            store, spark.createDataFrame(lines, "line_no long, line_text string")
        )
    expected = [
        ("processed", "datas/a.csv"),
        ("error", "datas/b.csv"),
        ("error", "datas/unlogged.csv"),
    ]
    assert_same_rows(store.ledger_entries(), expected)


def test_log_preserves_append_order_with_decreasing_timestamps(spark, store):
    for batch_id in range(40):
        columns = {"path": lit(str(batch_id)), "status": lit("ERROR")}
        outcome = spark.range(1, numPartitions=1).withColumns(columns)
        store.append_log(outcome, batch_id, utc(2024, 1, 1, 0, 59 - batch_id))
    lines = store.numbered_log_lines().orderBy("line_no").collect()
    assert [int(line.line_text.split(" :: ")[1]) for line in lines] == list(range(40))


def test_ledger_log_and_runs_use_independent_batch_ids(spark, store):
    write_files(store, {"datas/a.csv": make_csv_text(("a", 1))})
    process_pending(store)
    outcomes = spark.createDataFrame([("b", "ERROR")], "path string, status string")
    store.append_ledger(outcomes, 0)
    store.append_log(outcomes, 0)
    assert_recorded(store, [("datas/a.csv", "PROCESSED"), ("b", "ERROR")])


def test_cleanup_candidates_are_markers_staging_files_and_superseded_totals(store):
    stale_files = {"results/other.csv/_SUCCESS": "", ".draft-0/1": ""}
    write_files(store, stale_files)
    for name in "ab":
        write_files(store, {f"datas/{name}.csv": make_csv_text(("a", 1))})
        process_pending(store)
    paths = {file.path for file in repair.list_cleanup_candidates(store).collect()}
    folders = {path.split("-")[0] for path in paths - set(stale_files)}
    assert paths > set(stale_files) and folders == {
        "state/processing/sender_totals/version=b00000001"
    }


def test_ledger_appends_skip_replays_and_empty_batches(spark, store):
    outcomes = spark.createDataFrame(
        [("a", "ERROR"), ("a", "ERROR")], "path string, status string"
    )
    store.append_ledger(outcomes.limit(0), 0)
    assert read_files(store) == {}
    for batch_id in (0, 1, 1):
        store.append_ledger(outcomes, batch_id)
    assert_same_rows(
        store.processing.read(LEDGER), [("a", "ERROR", 0), ("a", "ERROR", 1)]
    )


def test_log_appends_preserve_existing_lines_and_skip_replays(spark, store):
    write_files(store, {TEXT_LOG: "damaged\n\n"})
    outcomes = spark.range(1).select(
        lit("a\r\nb").alias("path"), lit("ERROR").alias("status")
    )
    for _ in range(2):
        store.append_log(outcomes, 0, utc(2024, 7, 1))
    new_line = "2024-07-01 00:00:00 (utc) :: a  b :: ERROR"
    assert_same_rows(store.log_lines(), [("damaged",), ("",), (new_line,)])
    assert_same_rows(
        store.numbered_log_lines(), [("damaged", 0), ("", 1), (new_line, 2)]
    )


def test_summarise_csv_files_skips_and_reports_invalid_input(store):
    files = {
        "a.csv": make_csv_text(("a", 1), ("b", "bad")),
        "b.csv": "other\n1\n",
        "c.csv": "",
    }
    write_files(store, files)
    assert results.summarise_csv_files(store, list(files)) == results.SummaryReport(
        3, 2, 1
    )
    assert collect_totals(store) == {"a": (1.0, 1)}
    assert results.summarise_csv_files(store, []) == results.SummaryReport(0, 0, 0)
    assert collect_totals(store) == {}


def test_summarising_and_processing_agree_on_multiline_fields(store):
    write_files(store, {"datas/a.csv": make_csv_text(("a", 5), ('"two\nlines"', 10))})
    for job in (
        lambda: results.summarise_csv_files(store, ["datas/a.csv"]),
        lambda: process_pending(store),
    ):
        job()
        assert collect_totals(store) == {"a": (5.0, 1), "two\nlines": (10.0, 1)}


def test_named_query_is_saved_as_single_file(spark, store):
    sql = "SELECT account_sender_name AS who, max(amount) AS most FROM transactions GROUP BY 1"
    saved_df = results.save_named_query(
        store,
        make_transactions_from_amounts(spark, {" a, b": [1.0, 2.0]}),
        sql,
        "peaks",
    )
    assert_same_rows(saved_df, [(" a, b", 2.0)])
    assert read_files(store) == {
        "results/peaks.csv/part-00000.csv": 'who,most\n" a, b",2.0\n'
    }
