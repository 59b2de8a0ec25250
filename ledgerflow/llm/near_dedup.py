"""Near-duplicate detection using BagMinHash LSH banding, verified by weighted Jaccard similarity.

Exact duplicates count as one text. Each text is verified against the hub (most central text) of each of
its buckets, giving at most `bands` candidate pairs per text. This resolves both isolated pairs and
groups of variants of any size. If a bucket still spans multiple classes, `overlap_join` finds the
remaining links among its texts with an exact similarity join.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, explode, lit, struct

from ledgerflow.llm.bag_minhash import (
    build_shingle_bag,
    compute_signatures,
    weighted_jaccard,
)
from ledgerflow.llm.documents import (
    document_key,
    document_text,
    pack_rows,
    text_digest,
    unpack_rows,
    with_duplicate_index,
)
from ledgerflow.llm.overlap_join import find_cross_class_links
from ledgerflow.llm.tables import with_global_rank, materialize_table
from ledgerflow.llm.tasks import map_columns
from ledgerflow.operators.components import find_connected_components
from ledgerflow.operators.skew import join_null_safe

OUTPUT_COLUMNS = ("class_id", "class_size", "kept")
SIGNATURE_BATCH_SIZE = 64


def mark_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 6,
) -> DataFrame:
    """Add `class_id` (the smallest id in the near-duplicate class), `class_size` and `kept`.

    Texts are linked if the weighted Jaccard similarity of their shingles is at least `threshold`, and
    each connected component is a class. There are no false positive links. A link with similarity s is
    missed with probability at most (1 - s^band_size)^bands, or 0.00006 at s = 0.8 with the defaults.
    Exactly one row is kept per class, even if entire rows are duplicated. Texts shorter than a shingle
    only match texts with the same words, so all texts without words form one class.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    text = document_text().cast("binary")
    rows = pack_rows(
        docs, OUTPUT_COLUMNS, key=document_key(), digest=text_digest(text), text=text
    )

    bucketed = rows.withColumn(
        "buckets", _lsh_bucket_keys(col("text"), shingle_words, bands, band_size)
    )
    nodes = bucketed.groupBy("digest", "buckets").agg(
        F.min("key").alias("first"), count("*").alias("n_rows")
    )
    nodes = materialize_table(with_global_rank(nodes, "node", "digest"))
    members = _find_shared_buckets(
        nodes.select("node", explode("buckets").alias("bucket"))
    )
    candidates = nodes.select("node", "digest").join(members, "node", "left_semi")
    texts = materialize_table(
        join_null_safe(rows, candidates, ["digest"]).select("node", "text").distinct()
    )

    links = materialize_table(_link_to_hubs(members, texts, threshold, shingle_words))
    roots = find_connected_components(links)
    unresolved = materialize_table(
        _find_unresolved_nodes(_with_roots(members, roots)).join(texts, "node")
    )
    if not unresolved.isEmpty():
        roots = find_connected_components(
            links.union(find_cross_class_links(unresolved, threshold, shingle_words))
        )

    nodes = _with_roots(nodes.drop("buckets"), roots)
    classes = nodes.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("n_rows").alias("class_size")
    )
    classes = join_null_safe(
        nodes.select("digest", "root"), classes.where("class_size > 1"), ["root"]
    )
    rows = join_null_safe(rows.drop("text"), classes, ["digest"], "left")

    ids_are_unique = docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    rows = with_duplicate_index(
        rows, "key", None if ids_are_unique else col("key") == col("keeper")
    )
    canonical_key = coalesce("keeper", "key")
    return unpack_rows(
        rows,
        class_id=canonical_key["doc_id"],
        class_size=coalesce("class_size", lit(1)),
        kept=(col("key") == canonical_key) & (col("repeat") == 0),
    )


def _lsh_bucket_keys(
    text: Column, shingle_words: int, bands: int, band_size: int
) -> Column:
    """Return one LSH bucket key per band.

    A point's id determines its signature component, so the sum of a band's ids can serve as its key.
    """

    @arrow_udf("array<long>")
    def band_keys(texts: pa.Array) -> pa.Array:
        keys = []
        for start in range(0, len(texts), SIGNATURE_BATCH_SIZE):
            batch = texts.slice(start, SIGNATURE_BATCH_SIZE).to_pylist()
            signatures = compute_signatures(
                [build_shingle_bag(doc, shingle_words) for doc in batch],
                bands * band_size,
            )
            keys.extend(
                signatures.reshape(-1, bands, band_size).sum(axis=2).view("int64")
            )
        return pa.array(keys, pa.list_(pa.int64()))

    return band_keys(text)


def _find_shared_buckets(memberships: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node, adding `bucket_size` and `hub`.

    The hub is the member with the most bucket collisions across all bands, typically the original
    from which the variants derive.
    """
    bucket_sizes = memberships.groupBy("bucket").agg(count("*").alias("bucket_size"))
    members = join_null_safe(
        memberships, bucket_sizes.where("bucket_size > 1"), ["bucket"]
    )
    members = materialize_table(
        members.withColumn(
            "meetings", F.sum("bucket_size").over(Window.partitionBy("node"))
        )
    )
    hubs = members.groupBy("bucket").agg(
        F.max(struct("meetings", "node"))["node"].alias("hub")
    )
    return join_null_safe(members, hubs, ["bucket"], "left")


def _link_to_hubs(
    members: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    def similarity(left: bytes, right: bytes) -> float:
        return weighted_jaccard(
            build_shingle_bag(left, shingle_words),
            build_shingle_bag(right, shingle_words),
        )

    pairs = (
        members.where("node != hub")
        .select("node", "hub")
        .distinct()
        .join(texts, "node")
    )
    pairs = join_null_safe(pairs, texts.toDF("hub", "hub_text"), ["hub"])
    return pairs.where(
        map_columns(similarity, "double", "text", "hub_text") >= threshold
    ).select("node", "hub")


def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return `node` and `root` for all texts in buckets that may contain an unverified cross-class pair."""
    members = members.where("bucket_size > 2")
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("is_mixed"))
        .where("is_mixed")
    )
    return (
        join_null_safe(members, mixed_buckets, ["bucket"])
        .select("node", "root")
        .distinct()
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
