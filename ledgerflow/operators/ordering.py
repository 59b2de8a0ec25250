"""Running totals, row numbers and order statistics without a single-partition sort.

Rows are range-partitioned by the sort key. A window function aggregates within each partition, and
per-partition totals supply the contribution of the preceding partitions.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from ledgerflow.operators.skew import MAX_GROUP_ROWS, split_skewed_groups
from ledgerflow.session import materialise_checkpoint


def with_preceding_sums(
    df: DataFrame, order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add the sum of each named integer expression over all preceding rows; 0 for the first row."""
    return _with_preceding_aggregate(df, order_by, values, F.sum, sum, _null_safe_add)


def with_preceding_maxima(
    df: DataFrame, order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add the maximum of each named integer expression over all preceding rows; null if none."""
    return _with_preceding_aggregate(df, order_by, values, F.max, max, greatest)


def with_row_offsets(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add `rows_before` and `group_rows` per group. `order_by` must be unique within each group."""
    return with_skew_split_row_offsets(
        *split_skewed_groups(df, keys, max_group_rows), keys, order_by
    )


def with_skew_split_row_offsets(
    small_groups: DataFrame,
    skewed_groups: DataFrame | None,
    keys: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Like `with_row_offsets`, for input whose groups too large for one task are already split out."""
    offsets = _offsets_in_one_task(
        small_groups.withColumn("copies", lit(1)), keys, order_by
    )
    if skewed_groups is not None:
        offsets = offsets.unionByName(
            _offsets_across_tasks(
                skewed_groups.withColumn("copies", lit(1)), keys, order_by
            )
        )
    return offsets.drop("copies")


def get_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Column],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return `group_rows` and the exact `value_col` at each named rank per group, ignoring nulls.

    Ranks are zero-based, in ascending order, and given as expressions on the `group_rows` column.
    """
    values = df.select(*keys, value_col).where(col(value_col).isNotNull())
    small_groups, skewed_groups = split_skewed_groups(values, keys, max_group_rows)
    offsets = _offsets_in_one_task(
        small_groups.withColumn("copies", lit(1)), keys, value_col
    )
    if skewed_groups is not None:
        # Range partitioning cannot split equal values, so collapse them into one row with a count.
        value_counts = skewed_groups.groupBy(*keys, value_col).agg(
            count("*").alias("copies")
        )
        offsets = offsets.unionByName(
            _offsets_across_tasks(value_counts, keys, value_col)
        )
    first_rank = col("rows_before")
    last_rank = col("rows_before") + col("copies") - 1
    rank_values = (
        F.max(when(rank.between(first_rank, last_rank), col(value_col))).alias(name)
        for name, rank in ranks.items()
    )
    return offsets.groupBy(*keys, "group_rows").agg(*rank_values)


def _with_preceding_aggregate(
    df: DataFrame,
    order_by: Sequence[str],
    values: Mapping[str, Column],
    spark_agg: Callable[[Column], Column],
    driver_agg: Callable[[Iterable[int]], int],
    combine_columns: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add an aggregate of each named expression over all preceding rows.

    `spark_agg`, `driver_agg` and `combine_columns` must implement the same aggregate over rows,
    Python integers and a pair of columns, respectively.
    """
    partitioned = _range_partition(df, order_by)
    agg_exprs = (spark_agg(value).alias(name) for name, value in values.items())
    # Collects only one row per shuffle partition to the driver.
    partition_totals = partitioned.groupBy("_range").agg(*agg_exprs).collect()
    preceding_window = _preceding_rows_window(["_range"], order_by)
    columns = {}
    for name, value in values.items():
        prefixes = _exclusive_prefix_scan(
            {row["_range"]: row[name] for row in partition_totals}, driver_agg
        )
        partition_prefix = from_json(lit(json.dumps(prefixes)), "array<long>")[
            col("_range")
        ]
        columns[name] = combine_columns(
            partition_prefix, spark_agg(value).over(preceding_window)
        )
    return partitioned.withColumns(columns).drop("_range")


def _exclusive_prefix_scan(
    totals: Mapping[int, int | None], aggregate: Callable[[Iterable[int]], int]
) -> list[int | None]:
    """Return, for each partition, the aggregate of all preceding partitions' totals."""
    prefixes = [None]
    for partition_id in range(max(totals, default=0)):
        non_null = [
            total
            for total in (prefixes[-1], totals.get(partition_id))
            if total is not None
        ]
        prefixes.append(aggregate(non_null) if non_null else None)
    return prefixes


def _offsets_in_one_task(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "rows_before": row_number().over(window).cast("long") - 1,
            "group_rows": count("*").over(unbounded_window),
        }
    )


def _offsets_across_tasks(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    # A slice is one group's rows within one range partition. The struct makes the join key null-safe.
    partitioned = _range_partition(df, [*keys, order_by])
    sliced = partitioned.withColumn("_slice", struct("_range", *keys)).drop("_range")
    group_keys = [f"_slice.{key}" for key in keys]
    slice_stats = sliced.groupBy("_slice").agg(F.sum("copies").alias("size"))
    slice_stats = slice_stats.select(
        "_slice",
        F.sum("size")
        .over(_preceding_rows_window(group_keys, ["_slice._range"]))
        .alias("_before_slice"),
        F.sum("size").over(Window.partitionBy(*group_keys)).alias("group_rows"),
    )
    offset_in_slice = F.sum("copies").over(
        _preceding_rows_window(["_slice"], [order_by])
    )
    return (
        sliced.join(slice_stats, "_slice")
        .withColumn(
            "rows_before", _null_safe_add(col("_before_slice"), offset_in_slice)
        )
        .drop("_slice", "_before_slice")
    )


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by `order_by` and add the partition ID as `_range`.

    Range bounds are sampled, so the checkpoint is needed for all consumers to see the same partitions.
    """
    return materialise_checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _null_safe_add(one: Column, other: Column) -> Column:
    return coalesce(one, lit(0)) + coalesce(other, lit(0))
