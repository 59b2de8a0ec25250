"""Selects a small subset of a text's suffixes to index, without missing any long repeated substring.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) assigns each window an anchor: the start of the n-gram with
the smallest hash among its leading n-grams. This depends only on the window's content, so identical windows
have their anchor at the same offset, and adjacent windows usually share an anchor.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, posexplode, sort_array, xxhash64

from ledgerflow.llm.tables import materialize_table
from ledgerflow.llm.tasks import ngram_hashes, map_columns
from ledgerflow.operators.skew import join_null_safe

WINDOWS_AT_A_TIME = 2**16


class Anchors(NamedTuple):
    """Parallel arrays in anchor order: position, start of the first window to select it, and n-gram hash."""

    position: np.ndarray
    first_window: np.ndarray
    gram_hash: np.ndarray


def find_anchors(symbols: np.ndarray, ngram_size: int, reach: int) -> Anchors:
    """Find the anchor of every window of `reach` consecutive n-grams; ties go to the leftmost n-gram."""
    batches = [np.empty((3, 0), np.int64)]
    for start in range(0, len(symbols) - ngram_size - reach + 2, WINDOWS_AT_A_TIME):
        hashes = ngram_hashes(
            symbols[start : start + WINDOWS_AT_A_TIME + ngram_size + reach - 2],
            ngram_size,
        )
        minima = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < reach:
            step = min(span, reach - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        run_starts = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1]]))
        positions = minima[run_starts].view(np.int64) & 0xFFFFFFFF
        batches.append(
            np.array(
                [
                    start + positions,
                    start + run_starts,
                    hashes[positions].view(np.int64),
                ]
            )
        )
        if start and batches[-1][0, 0] == batches[-2][0, -1]:
            batches[-1][:, 0], batches[-2] = batches[-2][:, -1], batches[-2][:, :-1]
    return Anchors(*np.concatenate(batches, axis=1))


def find_texts_with_shared_anchors(
    rows: DataFrame, fingerprint_fn: Callable[[bytes], np.ndarray], within_a_text: bool
) -> DataFrame:
    """Return `digest`, `text`, `shared` anchor indices and minimum `owner` for texts with shared anchors.

    `fingerprint_fn` hashes the leading symbols at each anchor of a text. A suffix whose fingerprint occurs
    once is unique, so it is pruned using its 8-byte hash instead of its content. A hash collision only
    retains an unneeded suffix. Exact duplicates count as one text, and repeats within a text count only
    if `within_a_text` is set.
    """
    rows = rows.select("digest", "text", "owner", xxhash64("text").alias("text_hash"))
    fingerprints = materialize_table(
        rows.select(
            "text_hash",
            map_columns(fingerprint_fn, "array<long>", "text").alias("prints"),
        )
    )
    fingerprints = fingerprints.select(
        "text_hash", posexplode("prints").alias("anchor", "print")
    )

    location = (
        col("text_hash").bitwiseXOR(col("anchor"))
        if within_a_text
        else col("text_hash")
    )
    repeated = (
        fingerprints.groupBy("print")
        .agg((F.min(location) < F.max(location)).alias("repeats"))
        .where("repeats")
    )
    shared = join_null_safe(fingerprints, repeated, ["print"]).groupBy("text_hash")
    shared = materialize_table(
        shared.agg(sort_array(collect_set("anchor")).alias("shared"))
    )
    texts = join_null_safe(rows, shared, ["text_hash"]).groupBy(
        "digest", "text", "shared"
    )
    return texts.agg(F.min("owner").alias("owner"))
