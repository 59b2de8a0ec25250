"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

A text's fingerprint is sum(byte[i] * base^i) modulo a prime, computed for two primes. Each chunk
contributes its own hash multiplied by base^offset, so the chunks of a large text can be hashed in
separate tasks and summed. Texts that share a fingerprint are then compared with their group's leader,
the document with the smallest key.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
)

from ledgerflow.llm.documents import (
    document_key,
    document_text,
    pack_rows,
    collapse_whitespace,
    unpack_rows,
    with_duplicate_index,
)
from ledgerflow.llm.tables import materialize_table
from ledgerflow.llm.tasks import map_columns
from ledgerflow.operators.skew import join_null_safe, broadcast_if_small

OUTPUT_COLUMNS = ("keep_id", "group_size", "kept")

# (base, prime) pairs. With primes below 2^31, the sum over a chunk of up to 16 MiB fits in 63 bits.
POLYNOMIALS = ((1_103_515_245, 2_147_483_647), (1_583_458_089, 2_147_483_629))
MAX_CHUNK_BYTES = 2**24


def mark_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = 2**16,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`, grouping texts that match after collapsing whitespace.

    Exactly one row with the smallest id is kept per group, even if entire rows are duplicated. Null
    and empty texts form one group. Fingerprint collisions cost an extra pass but never merge groups.
    """
    if not 0 < chunk_bytes <= MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must be from 1 to {MAX_CHUNK_BYTES}")
    texts = docs.select(document_key().alias("key"), document_text().alias("text"))
    rows = pack_rows(docs, OUTPUT_COLUMNS, key=document_key())

    candidates = _find_duplicate_candidates(
        materialize_table(compute_fingerprints(texts, chunk_bytes, polynomials))
    )
    candidate_texts = join_null_safe(
        texts, broadcast_if_small(candidates.select("key")), ["key"]
    ).dropDuplicates(["key"])
    duplicates = _verify_duplicates(
        candidates, materialize_table(_split_into_chunks(candidate_texts, chunk_bytes))
    )
    group_sizes = duplicates.groupBy("leader").agg(F.sum("n_rows").alias("group_size"))
    duplicates = broadcast_if_small(join_null_safe(duplicates, group_sizes, ["leader"]))

    leader = coalesce("leader", "key")
    needs_tiebreak = (col("key") == leader) & (col("n_rows") > 1)
    rows = join_null_safe(rows, duplicates, ["key"], "left")
    rows = with_duplicate_index(
        rows,
        "key",
        None if duplicates.where(needs_tiebreak).isEmpty() else needs_tiebreak,
    )
    return unpack_rows(
        rows,
        keep_id=leader["doc_id"],
        group_size=coalesce("group_size", lit(1)),
        kept=(col("key") == leader) & (col("repeat") == 0),
    )


def compute_fingerprints(
    texts: DataFrame,
    chunk_bytes: int,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Return `n_rows` and the `fingerprint` of `text` per `key`. Chunk size does not affect the result."""
    power_tables = [
        (_modular_powers(base, prime, chunk_bytes), base, prime)
        for base, prime in polynomials
    ]

    def hash_chunk(chunk: bytes, offset: int) -> list[int]:
        values = np.frombuffer(chunk, np.uint8).astype(np.int64)
        return [
            int(values @ powers[: len(values)]) * pow(base, offset, prime) % prime
            for powers, base, prime in power_tables
        ]

    is_large = octet_length("text") > chunk_bytes
    rebalanced_chunks = _split_into_chunks(texts.where(is_large), chunk_bytes).hint(
        "rebalance", "key", "offset"
    )
    chunks = _split_into_chunks(texts.where(~is_large), chunk_bytes).unionByName(
        rebalanced_chunks
    )
    chunk_hashes = chunks.withColumn(
        "shares", map_columns(hash_chunk, "array<long>", "chunk", "offset")
    )
    chunk_hashes = chunk_hashes.groupBy("key", "length", "offset", "shares").count()
    hash_sums = (
        F.sum(col("shares")[i]) % prime for i, (_, prime) in enumerate(polynomials)
    )
    return chunk_hashes.groupBy("key").agg(
        F.max("count").alias("n_rows"),
        array(F.max("length"), *hash_sums).alias("fingerprint"),
    )


def _modular_powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return powers


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Collapse whitespace and split each text into byte chunks. An empty text yields one empty chunk."""
    normalized = texts.select(
        "key", collapse_whitespace(col("text")).cast("binary").alias("content")
    )
    length = F.length("content")
    offsets = sequence(lit(0), greatest(length - 1, lit(0)), lit(chunk_bytes))
    chunks = transform(
        offsets,
        lambda offset: struct(
            length.alias("length"),
            offset.alias("offset"),
            substring("content", offset + 1, chunk_bytes).alias("chunk"),
        ),
    )
    return normalized.select("key", inline(chunks))


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    """Return documents whose fingerprint occurs in multiple rows, with the smallest key as `leader`."""
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("leader"), F.sum("n_rows").alias("total")
    )
    return materialize_table(
        join_null_safe(
            fingerprints, groups.where("total > 1").drop("total"), ["fingerprint"]
        )
    )


def _verify_duplicates(candidates: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return `key`, `n_rows` and `leader` for confirmed duplicates.

    Candidates that differ from their leader are regrouped under a new leader and compared again.
    """
    leader_chunks = chunks.select(
        col("key").alias("leader"), "offset", col("chunk").alias("wanted")
    )
    verified_dfs = []
    while True:
        pairs = join_null_safe(
            candidates.join(chunks, "key"), leader_chunks, ["leader", "offset"]
        )
        is_equal = bool_and(col("chunk") == col("wanted"))
        compared = materialize_table(
            pairs.groupBy(*candidates.columns).agg(is_equal.alias("is_equal"))
        )
        verified_dfs.append(
            compared.where("is_equal").select("key", "n_rows", "leader")
        )
        collisions = compared.where("NOT is_equal").drop("leader", "is_equal")
        if collisions.isEmpty():
            return reduce(DataFrame.unionByName, verified_dfs)
        candidates = _find_duplicate_candidates(collisions)
