"""Connected components of nodes linked by shared keys, directly or transitively."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from ledgerflow.operators.skew import join_null_safe, broadcast_if_small
from ledgerflow.session import materialise_parquet

MAX_TASK_LINKS = 200_000


def find_shared_memberships(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key has multiple distinct `node` values, adding the minimum node as `hub`.

    Linking each node to the hub connects a key's n nodes with n edges instead of O(n^2) pairs.
    """
    hubs = members.groupBy(*keys).agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    shared_keys = hubs.where(col("hub") < col("last")).drop("last")
    return join_null_safe(members, broadcast_if_small(shared_keys), keys)


def find_connected_components(
    hub_edges: DataFrame, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Map each `node` to the minimum node of its component (`root`), given `node` to `hub` edges.

    Roots and isolated nodes are omitted. Uses the large-star/small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, and the number
    of iterations is logarithmic in path length. Once at most `max_task_links` edges remain, a single
    task finishes with union-find, which is faster than even one more distributed iteration.
    """
    endpoints = greatest("node", "hub").alias("high"), least("node", "hub").alias("low")
    edges = _materialize_edges(hub_edges.select(*endpoints))
    while True:
        if edges.count() <= max_task_links:
            edges = materialise_parquet(
                edges.coalesce(1).mapInArrow(_union_find, edges.schema)
            )
            break
        if _is_star_forest(edges):
            break
        edges = _materialize_edges(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialise_parquet(edges.where(col("high") != col("low")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every edge points to a root, i.e. every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    is_inner = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .where("is_inner")
        .isEmpty()
    )


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = join_null_safe(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its lower neighbours to its minimum neighbour."""
    joined = join_null_safe(edges, _find_min_neighbours(edges, "high"), ["high"])
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low"))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents = {}

    def find_root(node):
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for batch in batches:
        for endpoints in zip(*batch.to_pydict().values()):
            low, high = sorted(map(find_root, endpoints))
            if low != high:
                parents[high] = low
    if parents:
        yield pa.record_batch(
            [list(parents), list(map(find_root, parents))], schema=batch.schema
        )
