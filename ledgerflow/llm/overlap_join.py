"""Exact similarity join that links near-duplicate classes without enumerating candidate pairs.

Intended for large LSH buckets, such as pages that share a long template. It uses prefix and positional
filtering: two similar bags must share one of their rarest shingles at an early enough position in both
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Most texts have no such
shingle and are pruned. The rest form clusters, whose overlaps are computed as matrix products over
tiles of bounded size. Each tile emits only a spanning forest.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from ledgerflow.llm.bag_minhash import build_shingle_bag
from ledgerflow.llm.tables import materialize_table
from ledgerflow.llm.tasks import map_columns, map_partitions
from ledgerflow.operators.components import find_connected_components
from ledgerflow.operators.skew import join_null_safe

# Target number of texts per block. Blocks hold fewer texts if they are longer than `TYPICAL_BYTES`.
BLOCK_TEXTS, TYPICAL_BYTES = 512, 4096
COLUMN_BATCH_SIZE = 4096

# Relax bounds by this many shingles so rounding errors cannot prune a pair exactly at the threshold.
_TOLERANCE = 1e-3


def find_cross_class_links(
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return (`node`, `hub`) links connecting all similar texts, given `node`, class `root` and `text`."""
    clusters = find_connected_components(
        _find_candidate_links(texts, threshold, shingle_words)
    )
    clusters = clusters.union(clusters.select("root", "root").distinct()).toDF(
        "node", "cluster"
    )
    tiles = _assign_tiles(materialize_table(texts.join(clusters, "node")), block_texts)

    def find_tile_links(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        for _, members in groupby(rows, key=lambda row: row[0]):
            _, nodes, contents = zip(*members)
            adjacency = (
                _pairwise_jaccard([_tokens(text, shingle_words) for text in contents])
                >= threshold
            )
            yield from ((nodes[i], nodes[j]) for i, j in _spanning_forest(adjacency))

    return map_partitions(
        tiles.repartition("tile").sortWithinPartitions("tile"),
        find_tile_links,
        "node long, hub long",
    )


def _tokens(text: bytes, shingle_words: int) -> np.ndarray:
    """Expand the text's shingle bag into a set with one token per occurrence, preserving similarity."""
    elements, weights = build_shingle_bag(text, shingle_words)
    occurrences = np.arange(weights.sum()) - np.repeat(
        weights.cumsum() - weights, weights
    )
    return np.repeat(elements.view(np.int64), weights) + occurrences


def _find_candidate_links(
    texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Link texts on each token that could be the rarest one they share with a similar text.

    In both texts, the suffix starting at that token must be at least threshold / (1 + threshold) of
    their combined size. Each text is checked against the loosest bounds among texts with that token.
    """
    token_set = map_columns(
        lambda text: _tokens(text, shingle_words), "array<long>", "text"
    )
    tokenized = texts.withColumn("tokens", token_set)
    tokens = materialize_table(tokenized.drop("text")).select(
        "node", "root", size("tokens").alias("size"), explode("tokens").alias("token")
    )
    shared_tokens = tokens.groupBy("token").count().where("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "token")
    prefixes = join_null_safe(tokens, shared_tokens, ["token"]).withColumn(
        "left", row_number().over(frequency_window)
    )
    prefixes = materialize_table(
        prefixes.where(col("left") + _TOLERANCE >= threshold * col("size"))
    )

    required_share = threshold / (1 + threshold) * col("size")
    slack = col("left") + _TOLERANCE - required_share
    bounds = prefixes.groupBy("token").agg(
        F.min(required_share).alias("least_demand"), F.max(slack).alias("best_offer")
    )
    candidates = join_null_safe(prefixes, bounds, ["token"])
    candidates = candidates.where(
        (slack >= col("least_demand")) & (required_share <= col("best_offer"))
    )
    is_cross_class = F.min("root") < F.max("root")
    hubs = candidates.groupBy("token").agg(
        F.min("node").alias("hub"), is_cross_class.alias("mixed")
    )
    return join_null_safe(candidates, hubs.where("mixed"), ["token"]).select(
        "node", "hub"
    )


def _assign_tiles(members: DataFrame, block_texts: int) -> DataFrame:
    """Return `tile`, `node` and `text` rows such that every pair of texts in a cluster shares a tile.

    Pairs within a cluster's largest class are exempt, which keeps clusters dominated by one class cheap.
    """
    load = greatest(length("text") / TYPICAL_BYTES, lit(1)) / block_texts
    classes = members.groupBy("cluster", "root").agg(F.sum(load).alias("load"))
    clusters = classes.groupBy("cluster").agg(
        F.max(struct("load", "root"))["root"].alias("largest"),
        ceil(F.max("load")).alias("inner"),
        ceil(F.sum("load") - F.max("load")).alias("outer"),
    )
    # Blocks for texts outside the largest class are numbered first.
    in_largest_class = col("root") == col("largest")
    largest_blocks = col("inner")
    other_blocks = col("outer")
    node_hash = xxhash64("node")
    block = when(
        in_largest_class, other_blocks + pmod(node_hash, largest_blocks)
    ).otherwise(pmod(node_hash, other_blocks))
    partners = sequence(
        lit(0),
        when(in_largest_class, other_blocks).otherwise(other_blocks + largest_blocks)
        - 1,
    )
    paired = join_null_safe(
        members, materialize_table(clusters), ["cluster"]
    ).withColumn("partner", explode(partners))
    tile = array("cluster", least(block, "partner"), greatest(block, "partner"))
    return paired.select(tile.alias("tile"), "node", "text")


def _pairwise_jaccard(token_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the pairwise Jaccard similarity matrix. Only off-diagonal entries are meaningful."""
    sizes = np.array([len(tokens) for tokens in token_sets])
    tokens = np.concatenate(token_sets)
    order = tokens.argsort()
    _, counts = np.unique(tokens[order], return_counts=True)
    rows = np.repeat(np.arange(len(token_sets)), sizes)[order][
        np.repeat(counts > 1, counts)
    ]
    counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(counts)), counts)

    overlaps = np.zeros((len(token_sets), len(token_sets)))
    for start in range(0, len(counts), COLUMN_BATCH_SIZE):
        batch = slice(*columns.searchsorted([start, start + COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(token_sets), min(COLUMN_BATCH_SIZE, len(counts) - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps / (sizes[:, None] + sizes - overlaps)


def _spanning_forest(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    visited = np.zeros(len(adjacency), bool)
    for root in range(len(adjacency)):
        frontier = [] if visited[root] else [root]
        visited[root] = True
        while len(frontier):
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & ~visited)
            visited[frontier] = True
            yield from ((node, root) for node in frontier)
