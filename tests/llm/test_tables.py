"""Tests for repartitioning tables that would otherwise be read by too few tasks."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from ledgerflow.llm.tables import ensure_parallelism

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


def make_single_row_group_table(spark, folder, rows):
    path = str(folder / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA),
        path,
    )
    return spark.read.parquet(path)


def test_repartitions_single_row_group_preserving_nulls_and_duplicates(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(100)] + [
        (None, None),
        (1, ""),
    ] * 50
    repartitioned_df = ensure_parallelism(
        make_single_row_group_table(spark, tmp_path, rows)
    )
    assert Counter(map(tuple, repartitioned_df.collect())) == Counter(rows)
    row_counts = Counter(
        partition_id
        for (partition_id,) in repartitioned_df.select(spark_partition_id()).collect()
    )
    assert len(row_counts) == spark.sparkContext.defaultParallelism
    assert max(row_counts.values()) - min(row_counts.values()) <= 1


def test_skips_repartition_when_table_has_enough_files(spark, tmp_path):
    folder = str(tmp_path / "documents.parquet")
    spark.range(0, 100, 1, spark.sparkContext.defaultParallelism).write.parquet(folder)
    df = spark.read.parquet(folder)
    assert ensure_parallelism(df) is df


def test_skips_repartition_when_dataframe_has_enough_partitions(spark):
    df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df) is df


def test_preserves_columns_of_empty_table(spark, tmp_path):
    result_df = ensure_parallelism(make_single_row_group_table(spark, tmp_path, []))
    assert (result_df.columns, result_df.count()) == (SCHEMA.names, 0)
