"""Join and grouping helpers for handling data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from ledgerflow.session import materialise_checkpoint

BROADCAST_LIMIT_BYTES = 64 * 2**20

# Maximum number of rows from one group to process in a single task.
MAX_GROUP_ROWS = 50_000


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialise a join input and hint a broadcast join if it fits `limit_bytes`, else a sort-merge join.

    Without the hint, Spark would start shuffling the large side before detecting that this side is small.
    """
    return apply_join_hint(materialise_checkpoint(df), limit_bytes)


def apply_join_hint(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Apply the `broadcast_if_small` hint to an already materialised DataFrame, without checkpointing."""
    row_bytes = _estimate_size_bytes(struct("*"), df.schema)
    total_bytes = df.agg(F.sum(row_bytes)).first()[0]
    if total_bytes is None:
        return df.limit(0)
    return broadcast(df) if total_bytes <= limit_bytes else df.hint("merge")


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        return 8 + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(8),
        )
    if isinstance(data_type, (ArrayType, MapType)):
        raise TypeError(
            f"the size of a column of type {data_type.simpleString()} cannot be measured"
        )
    return lit(8)


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, using null-safe equality on the join keys.

    Null-safe keys also stop the join from sharing a shuffle with an upstream or downstream
    aggregation. Adaptive query execution can only split a skewed partition if its shuffle is not shared.
    """
    key_aliases = {key: f"_attached_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], max_group_rows: int = MAX_GROUP_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into (non-skewed, skewed); the latter is None if no group exceeds `max_group_rows`.

    Groups are identified by a hash of their keys. At worst, a collision treats a small group as skewed.
    """
    group_hash = xxhash64(*keys)
    group_sizes = df.groupBy(group_hash.alias("_hot_group")).count()
    skewed_groups = materialise_checkpoint(
        group_sizes.where(col("count") > max_group_rows).drop("count")
    )
    if skewed_groups.isEmpty():
        return df, None
    skewed_groups = broadcast_if_small(skewed_groups)
    is_skewed = group_hash == col("_hot_group")
    return df.join(skewed_groups, is_skewed, "left_anti"), df.join(
        skewed_groups, is_skewed, "left_semi"
    )
