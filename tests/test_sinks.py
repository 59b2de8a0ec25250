"""Test the sinks for named files, published results and batch tables."""

import gzip
import threading
import time
from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, format_string, lit, when
from pyspark.sql.types import DateType, LongType, StringType

from ledgerflow.schemas import build_schema
from ledgerflow.sinks.batch_tables import BatchTables, Table, build_write_order_key
from ledgerflow.sinks.named_files import write_fragments, write_lines
from ledgerflow.sinks.results import publish_result
from ledgerflow.sources.results import read_result, read_result_files
from tests.support.builders import (
    SimulatedCrash,
    read_files,
    utc,
    with_settings,
    write_files,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.snapshots import NAMES

NUMBERS = Table(
    "numbers", build_schema(id=LongType(), batch_id=LongType()), merge_every=3
)
DAYS = Table(
    "days", build_schema(text=StringType(), day=DateType()), partition_by="day"
)


def make_numbered_lines(spark, n_lines: int):
    path = format_string("folder/%d.txt", col("id") % 3)
    return spark.range(n_lines).withColumns(
        {"path": path, "position": -col("id"), "line": F.hex("id")}
    )


def make_single_file_lines(spark, n_lines: int):
    columns = {
        "path": lit("a.txt"),
        "fragment": lit(0),
        "position": lit(0),
        "line": lit("123456789"),
    }
    return spark.range(n_lines, numPartitions=1).withColumns(columns)


def test_write_lines_preserves_order_with_max_records_per_file(spark, tmp_path):
    with with_settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        written_files = write_lines(make_numbered_lines(spark, 10), tmp_path)
    expected = {
        "folder/0.txt": "9\n6\n3\n0\n",
        "folder/1.txt": "7\n4\n1\n",
        "folder/2.txt": "8\n5\n2\n",
    }
    assert read_files(tmp_path) == expected
    assert_same_rows(
        written_files, [(path, len(text)) for path, text in expected.items()]
    )


def test_task_retry_after_mid_write_failure_leaves_no_partial_output(spark, tmp_path):
    def fail_first_attempt(batches):
        for i, batch in enumerate(batches):
            if i == 20 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            yield batch

    fragments = make_single_file_lines(spark, 300_000)
    write_fragments(
        fragments.mapInArrow(fail_first_attempt, fragments.schema), tmp_path
    )
    assert {path: len(text) for path, text in read_files(tmp_path).items()} == {
        "a.txt": 3_000_000
    }


def test_job_cancelled_mid_write_leaves_no_partial_file(spark, tmp_path):
    def cancel_after_write_starts():
        while not any(
            path.is_file() and path.stat().st_size for path in tmp_path.rglob("*")
        ):
            time.sleep(0.01)
        spark.sparkContext.cancelAllJobs()

    fragments = make_single_file_lines(spark, 10**7)
    threading.Thread(target=cancel_after_write_starts, daemon=True).start()
    with pytest.raises(Exception, match="cancelled"):
        write_fragments(fragments, tmp_path)
    time.sleep(1)
    assert not (tmp_path / "a.txt").exists()


def test_fragments_from_multiple_tasks_are_concatenated_in_order_on_retry(
    spark, tmp_path
):
    path = (
        when(col("id") == 0, "old").when(col("id") == 1, "lone").otherwise("sub/large")
    )
    fragments = spark.range(12, numPartitions=3).withColumns(
        {
            "path": path,
            "fragment": -floor(col("id") / 2),
            "position": col("id"),
            "line": F.hex("id"),
        }
    )
    write_files(tmp_path, {"old": "0\n"})
    write_fragments(fragments, tmp_path)
    assert read_files(tmp_path) == {
        "old": "0\n",
        "lone": "1\n",
        "sub/large": "\n".join("AB89674523") + "\n",
    }


def test_overwriting_conflicting_file_requires_replace(spark, tmp_path):
    write_files(tmp_path, {"folder/0.txt": "foreign"})
    with pytest.raises(Exception, match="exists already"):
        write_lines(make_numbered_lines(spark, 1), tmp_path)
    assert read_files(tmp_path) == {"folder/0.txt": "foreign"}
    write_lines(make_numbered_lines(spark, 1), tmp_path, replace=True)
    assert read_files(tmp_path) == {"folder/0.txt": "0\n"}


def test_write_lines_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a plain relative path"):
        write_lines(
            make_numbered_lines(spark, 1).withColumn("path", lit("../x")),
            tmp_path / "in",
        )
    assert read_files(tmp_path) == {}


def test_result_round_trip_preserves_values(spark, store):
    amounts = [0.1 + 0.2, float("nan"), float("-inf"), float("inf"), 5e-324, None]
    timestamp = utc(2024, 11, 3, 4, 0, 0, 123456)
    values = [
        (name, amounts[i % 6], timestamp, timestamp.date(), name)
        for i, name in enumerate(NAMES)
    ]
    df = spark.createDataFrame(
        values, "a string, b double, c timestamp, d date, e string"
    )
    publish_result(df, store.root, "odd")
    read_back = partial(read_result_files, spark, store.root / "results/odd.csv")
    assert_same_rows(read_back(df.schema), values)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_back(df.toDF(*"ebcda").schema).collect()


@pytest.mark.parametrize("n_rows", [1, 40_000])
def test_reads_gzip_parts_and_uppercase_headers_at_any_size(spark, tmp_path, n_rows):
    write_files(tmp_path, {"a.csv": "A,B\n" + f"{'x' * 500},1\n" * n_rows})
    write_files(tmp_path, {"b.csv.gz": gzip.compress(b"a,b\ny,2\n")})
    df = read_result_files(spark, tmp_path, build_schema(a=StringType(), b=LongType()))
    assert df.agg(F.sum("b")).first()[0] == n_rows + 2


def test_single_column_result_preserves_nulls_and_blanks(spark, store):
    values = [(None,), ("",), (" ",), ("a",), (None,)]
    df = spark.createDataFrame(values, "only string")
    publish_result(df, store.root, "narrow")
    assert_same_rows(read_result(spark, store.root, "narrow", df.schema), values)


def test_publish_overwrites_only_target_result_and_leaves_no_staging_files(
    spark, store
):
    write_files(store, {"results/a.csv/part-00000-old.csv": "id\n7\n"})
    publish_result(spark.range(0), store.root, "b")
    previous_df = read_result(spark, store.root, "a", spark.range(0).schema)
    publish_result(previous_df.select((col("id") + 1).alias("id")), store.root, "a")
    assert read_files(store) == {
        "results/a.csv/part-00000-old.csv": "id\n8\n",
        "results/b.csv/part-00000.csv": "id\n",
    }


def test_publish_overwrites_result_from_spark_csv_writer(spark, store):
    spark.range(9).coalesce(1).write.csv(
        (store.root / "results/a.csv").uri, header=True
    )
    publish_result(spark.range(1), store.root, "a")
    assert_same_rows(read_result(spark, store.root, "a", spark.range(0).schema), [(0,)])


def test_publish_writes_multiple_partitions_to_single_file_in_order(spark, store):
    df = spark.range(30, numPartitions=6).where("id > 7").toDF('odd\n"name"')
    publish_result(df, store.root, "a")
    lines = "".join(f"{i}\n" for i in range(8, 30))
    assert read_files(store) == {
        "results/a.csv/part-00000.csv": '"odd\n""name"""\n' + lines
    }


def test_failed_query_preserves_previous_result(spark, store):
    publish_result(spark.range(1), store.root, "a")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publish_result(spark.range(1).select(1 / col("id")), store.root, "a")
    assert read_files(store) == {"results/a.csv/part-00000.csv": "id\n0\n"}


@pytest.mark.parametrize("name", ["", "../escape"])
def test_publish_rejects_invalid_result_name(spark, store, name):
    with pytest.raises(ValueError, match="result name"):
        publish_result(spark.range(1), store.root, name)


def test_batch_is_visible_only_after_commit(spark, store):
    tables = BatchTables(spark, store.root)
    with pytest.raises(SimulatedCrash), tables.batch() as batch:
        batch.append(NUMBERS, spark.range(5))
        assert (batch.read(NUMBERS).count(), tables.read(NUMBERS).count()) == (5, 0)
        raise SimulatedCrash
    with tables.batch() as batch:
        batch.append(NUMBERS, spark.range(1))
    assert_same_rows(tables.read(NUMBERS), [(0, 0)])


def test_batch_ids_can_be_out_of_order_but_not_reused(spark, store):
    tables = BatchTables(spark, store.root)
    for batch_id in (3, 0, 1):
        with tables.batch(batch_id):
            pass
    assert [tables.has_batch(n) for n in range(5)] == [True, True, False, True, False]
    assert tables.next_batch_id() == 4
    with pytest.raises(ValueError, match="not free"), tables.batch(3):
        pass


def test_detects_concurrent_writer(spark, store):
    tables = BatchTables(spark, store.root)
    with pytest.raises(RuntimeError, match="another writer"), tables.batch(
        0
    ), tables.batch(1):
        pass


def test_small_file_compaction_preserves_rows(spark, store):
    tables = BatchTables(spark, store.root)
    for i in range(10):
        with tables.batch() as batch:
            batch.append(NUMBERS, spark.range(i, i + 1, numPartitions=1))
    assert_same_rows(tables.read(NUMBERS), [(n, n) for n in range(10)])
    assert_same_rows(tables.read_since(NUMBERS, 8), [(8, 8), (9, 9)])
    assert len(tables.read(NUMBERS).inputFiles()) == 2
    assert (
        tables.superseded_files().where(col("path").endswith(".parquet")).count()
        == 9 + 3
    )


def test_compaction_preserves_upserts_partitions_and_text_order(spark, store):
    def get_max_text_per_day(df):
        return df.groupBy("day").agg(F.max("text").alias("text"))

    partitioned_table = replace(DAYS, merge_every=2)
    upsert_table = Table(
        "upserted", DAYS.schema, resolve=get_max_text_per_day, merge_every=2
    )
    text_table = Table(
        "lines", build_schema(text=StringType()), format="text", merge_every=2
    )
    tables = BatchTables(spark, store.root)
    values = [("c", None), ("a", None), ("b", date(2024, 1, 1))]
    for value in values:
        with tables.batch() as batch:
            for table in (partitioned_table, upsert_table, text_table):
                batch.append(table, spark.createDataFrame([value], DAYS.schema))
    assert_same_rows(tables.read(partitioned_table), values)
    assert_same_rows(tables.read(upsert_table), values[::2])
    ordered_df = (
        tables.read(text_table)
        .withColumn("place", build_write_order_key())
        .orderBy("place")
        .select("text")
    )
    assert collect_rows(ordered_df) == [("c",), ("a",), ("b",)]


def test_replace_partitions_preserves_other_partitions(spark, store):
    tables = BatchTables(spark, store.root)
    make_df = partial(spark.createDataFrame, schema=DAYS.schema)
    monday = date(2024, 1, 1)
    tuesday = date(2024, 1, 2)
    with tables.batch() as batch:
        batch.replace_partitions(
            DAYS, make_df([("old", monday), ("old", tuesday), ("old", None)])
        )
    files_before = set(tables.read(DAYS).inputFiles())
    with tables.batch() as batch:
        batch.replace_partitions(DAYS, make_df([("new", tuesday), ("new", None)]))
    assert_same_rows(
        collect_rows(tables.read(DAYS)),
        [("old", monday), ("new", tuesday), ("new", None)],
    )
    (unchanged_file,) = files_before & set(tables.read(DAYS).inputFiles())
    assert "day=2024-01-01" in unchanged_file
