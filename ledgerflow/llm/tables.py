"""Intermediate tables for the corpus operators, written to shared storage to survive executor loss."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from ledgerflow.session import materialise_parquet

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet and clean up its shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialise_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition and materialize `df` if scanning it would leave most cores idle.

    Spark cannot split a Parquet row group, so a file with a single row group is processed by one task.
    A table with enough files or row groups is returned unchanged, without reading its text data.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    nonempty_partitions = df.select(spark_partition_id()).distinct()
    if (
        2 * len(df.inputFiles()) >= parallelism
        or 2 * nonempty_partitions.count() >= parallelism
    ):
        return df
    return materialize_table(df.repartition(parallelism))


def with_global_rank(
    distinct_df: DataFrame, rank_column: str, *sort_columns: str
) -> DataFrame:
    """Sort the rows globally and add a rank that is monotonically increasing but not consecutive."""
    sorted_df = distinct_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return sorted_df.withColumn(rank_column, monotonically_increasing_id())
