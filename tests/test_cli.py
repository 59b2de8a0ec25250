"""End-to-end CLI tests on synthetic files."""

import pytest

from ledgerflow import cli
from ledgerflow.sources.snapshot import TABLES, read_table
from tests.support.builders import (
    make_csv_text,
    make_parquet_bytes,
    read_files,
    write_files,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    monkeypatch.chdir(tmp_path)

    def run_cli(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_pipeline_commands_end_to_end(run, tmp_path):
    write_files(tmp_path, {"in/a.csv": make_csv_text(("a", 1), ("a", 2), ("a", 4))})
    assert "n_landed=2" in run(
        "run", "in", "store", "--size-limit", "9", "--chunk-rows", "3"
    )
    write_files(tmp_path, {"in/b.csv": "amount,account_sender_name\n8,a\n"})
    assert "n_landed=1" in run("ingest", "in", "store")
    assert "|datas/data_2.csv|false|1|NULL|ERROR|" in run("quarantine", "store")
    assert "|3|2|1|0|0|" in run("status", "store")
    assert "|header|8,a|" in run("rejects", "store")
    assert "|datas/data_2.csv|PROCESSED|1|1|8.0|" in run("recover", "store")
    assert "n_pending=0" in run("process", "store")
    published_files = read_files(tmp_path / "store/results")
    assert published_files["result.csv/part-00000.csv"].endswith(",15.0,4\n")
    run("rebuild", "store")
    assert read_files(tmp_path / "store/results")["result.csv/part-00000.csv"].endswith(
        ",15.0,4\n"
    )
    assert run("log", "store").count("(utc)") == 4
    assert "|datas/data_2.csv|PROCESSED|" in run("rebuild-ledger", "store")
    assert "|3|3|0|0|0|" in run("status", "store")
    assert "sender_totals" in run("leftovers", "store")
    assert "|NULL|3|2|3|7.0|" in run("compact", "store", "table")
    assert "|7.0|" in run(
        "query", "store", "total", "SELECT sum(amount) AS total FROM transactions"
    )


def test_jobs_on_named_files(run, tmp_path):
    write_files(
        tmp_path,
        {"store/a.csv": make_csv_text(("a", 1), ("a", 2)), "store/b.txt": "x\n1\n2\n"},
    )
    assert "n_files_left_out=1" in run(
        "summarise", "store", "a.csv", "b.txt", "--name", "some"
    )
    assert "|3|" in run(
        "query",
        "store",
        "x",
        "SELECT sum(x) AS x FROM transactions",
        "--infer",
        "b.txt",
    )
    assert "a_part_2.csv" in run("split", "store", "parts", "--rows", "1")


def test_reports_run_on_snapshot_of_live_store(run, spark, tmp_path):
    write_files(
        tmp_path,
        {"in/a.csv": make_csv_text(("a", 1)), "in/b.csv": make_csv_text(("a", 1))},
    )
    run("run", "in", "store")
    write_files(tmp_path, {"in/c.parquet": make_parquet_bytes([{"txn_id": 1}])})
    run("snapshot", "in", "store", "snapshot")
    snapshot = str(tmp_path / "snapshot")
    row_counts = {
        name: read_table(spark, snapshot, name).count()
        for name in TABLES
        if name != "store_objects"
    }
    assert list(row_counts.values()) == [2, 4, 4, 1, 3, 4, 2, 0]
    assert "|a|1.0|0.0|2.0|2|" in run("report", "sender_stats", snapshot)
    assert "|datas/data_1.csv|datas/data_0.csv|2|1|" in run(
        "report", "duplicate_files", snapshot
    )
    assert "|2|2|0|0|0|" in run("report", "file_counts", snapshot)
    assert "|c.parquet|" in run("report", "unsent_files", snapshot)
    assert "datas/" not in run("report", "ledger_reconciliation", snapshot)


def test_saved_report_contains_all_rows(run, spark, sample_snapshot, tmp_path):
    run("report", "top_senders", sample_snapshot, "--save", str(tmp_path / "top"))
    assert spark.read.parquet(str(tmp_path / "top")).count() == 100
