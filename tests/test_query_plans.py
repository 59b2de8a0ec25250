"""Test the physical plan properties that scalability depends on."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when, xxhash64

from ledgerflow.operators import validation
from ledgerflow.operators.records import lines_to_records
from ledgerflow.operators.skew import (
    join_null_safe,
    broadcast_if_small,
    split_skewed_groups,
)
from ledgerflow.plans.warehouse import LatestTransactions
from ledgerflow.reports import listings, senders
from ledgerflow.sources.listing import list_files
from ledgerflow.sources.snapshot import read_table
from tests.support.builders import make_transactions, with_settings, write_files


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


def test_sender_stats_reads_two_columns_and_shuffles_once(
    spark, sample_snapshot, plan_of
):
    plan = plan_of(senders.sender_stats(spark, sample_snapshot))
    assert plan.count("Exchange") == 1
    assert "partial_stddev_samp" in plan
    assert "ReadSchema: struct<account_sender_name:string,amount:double>" in plan


def test_merge_summaries_uses_one_scan_and_no_join(spark, sample_snapshot, plan_of):
    plan = plan_of(senders.merge_summaries(spark, sample_snapshot))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )


def test_filters_are_pushed_down_to_scans(spark, sample_snapshot, plan_of):
    plan = plan_of(listings.pending_files(spark, sample_snapshot), "formatted")
    assert "StringStartsWith(path,datas/)" in plan
    assert "In(ledger, [error,processed])" in plan


def test_audit_sample_applies_window_group_limit_before_shuffle(
    spark, sample_snapshot, plan_of
):
    plan = plan_of(senders.sender_audit_sample(spark, sample_snapshot))
    assert "row_number(), 5, Partial" in plan


def test_validation_parses_each_record_once_without_python_udfs(
    spark, sample_snapshot, plan_of
):
    records = lines_to_records(read_table(spark, sample_snapshot, "landed_lines"))
    plan = plan_of(validation.get_valid_transactions(records))
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan


def test_broadcast_if_small_respects_size_threshold(spark, plan_of):
    df = spark.range(100)
    lookup_df = spark.range(10).withColumn("text", lit("x" * 1000))
    assert "BroadcastHashJoin" in plan_of(
        join_null_safe(df, broadcast_if_small(lookup_df, 20_000), ["id"])
    )
    assert "Broadcast" not in plan_of(
        join_null_safe(df, broadcast_if_small(lookup_df, 10_000), ["id"])
    )


def test_file_listings_are_not_auto_broadcast(spark, tmp_path, plan_of):
    assert "Broadcast" not in plan_of(
        list_files(spark, tmp_path).join(list_files(spark, tmp_path), "path")
    )


def test_latest_transactions_reads_without_shuffle_and_rewrites_only_affected_buckets(
    spark, tmp_path, plan_of
):
    table = LatestTransactions(spark, tmp_path)
    table.load(make_transactions(spark, [{"txn_id": 1}, {"txn_id": 2**20}]), 0)
    files_before = set(table.read().inputFiles())
    table.load(make_transactions(spark, [{"txn_id": 2}]), 1)
    assert "Exchange" not in plan_of(table.read())
    assert (
        table.read().count(),
        len(files_before & set(table.read().inputFiles())),
    ) == (3, 1)


def test_skew_join_is_optimized_between_aggregations_on_join_key(spark, plan_of):
    key = when(col("id") % 3 > 0, col("id") % 1000).alias("key")
    df = spark.range(300_000, numPartitions=16).select(
        key, xxhash64("id").alias("value")
    )
    max_df = df.groupBy("key").agg(F.max("value").alias("top"))
    result = (
        join_null_safe(df, max_df, ["key"])
        .groupBy("key")
        .agg(count_if(expr("value < top")))
    )
    skew_join_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with with_settings(spark, skew_join_settings):
        assert dict(result.collect())[None] == 99_999
        assert "skew=true" in plan_of(result)


def test_split_skewed_groups_keeps_groups_intact(spark):
    df = spark.createDataFrame([(None,)] * 3 + [("a",)] * 2, "key string")
    small_df, skewed_df = split_skewed_groups(df, ["key"], max_group_rows=2)
    assert (small_df.collect(), skewed_df.collect()) == ([("a",)] * 2, [(None,)] * 3)
    assert split_skewed_groups(df, ["key"], max_group_rows=3)[1] is None
