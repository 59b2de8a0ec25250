"""Remove all occurrences of long repeated byte strings, using a suffix array built by prefix doubling.

The suffix array is sparse: it only indexes suffixes that start at anchors (about 1 in 50), and treats the
text between two anchors (a phrase) as one symbol. Spark sorts the phrases to get the initial ranks, then
reranks by sorting rank pairs at offsets of 1, 2, 4, ... phrases. A suffix drops out once it is unique or
its rank covers its core, i.e. the phrases contained in every window with that anchor. Suffixes with the
same core form a suffix array interval, and comparing their left and right context gives the exact byte
boundaries of each repeat.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
)

from ledgerflow.llm.anchors import Anchors, find_anchors, find_texts_with_shared_anchors
from ledgerflow.llm.documents import document_text, pack_rows, text_digest, unpack_rows
from ledgerflow.llm.periodic_runs import collapse_periodic_runs
from ledgerflow.llm.repeats import (
    OCCURRENCE_SCHEMA,
    RepeatSearch,
    cut_out,
    deduplicate_leaves,
    leaf_id,
    find_repeated_spans,
    remove_spans,
)
from ledgerflow.llm.tables import with_global_rank, materialize_table
from ledgerflow.llm.tasks import ngram_hashes, map_partitions
from ledgerflow.operators.skew import join_null_safe

OUTPUT_COLUMNS = ("n_bytes", "removed_spans", "kept_bytes", "kept_text")
_NULL_OCCURRENCE = (None,) * 8


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, max_group_leaves: int = 500
) -> DataFrame:
    """Add `n_bytes`, the maximal `removed_spans` of the UTF-8 text, `kept_bytes` and `kept_text`.

    A byte is removed if it is part of a `min_bytes`-long substring that also occurs elsewhere, in the
    same row or another. IDs are ignored, so duplicate rows count as repeats of each other. Null texts and
    texts shorter than `min_bytes` are unchanged. If a removed span splits a character, `kept_text`
    contains U+FFFD there. `max_group_leaves` does not affect the result.
    """
    if min_bytes < 2 or max_group_leaves < 1:
        raise ValueError(
            "min_bytes must be at least 2, and max_group_leaves at least 1"
        )
    search = RepeatSearch(min_bytes, max(min_bytes // 4, 1), b"", max_group_leaves)
    text = document_text().cast("binary")
    packed_df = pack_rows(
        docs,
        OUTPUT_COLUMNS,
        digest=text_digest(text),
        text=text,
        owner=lit(None).cast("long"),
    )

    texts = find_texts_with_shared_anchors(
        packed_df, partial(_phrase_fingerprints, search), within_a_text=True
    )
    phrases = map_partitions(
        texts,
        partial(_generate_phrases, search),
        f"phrase binary, width int, {OCCURRENCE_SCHEMA}",
    )
    phrases = materialize_table(
        phrases.withColumn("position", monotonically_increasing_id())
    )
    intervals = rank_by_prefix_doubling(phrases.select("position", "phrase", "width"))

    occurrences = phrases.where("leaf IS NOT NULL")
    grouped_df = occurrences.join(intervals, "position", "left").withColumn(
        "group", coalesce("group", "leaf")
    )
    return unpack_rows(
        remove_spans(
            packed_df,
            find_repeated_spans(occurrences, deduplicate_leaves(grouped_df), search),
            search,
            _remove_collapsed_spans,
        ),
        n_bytes=col("cut.length"),
        removed_spans=col("cut.spans"),
        kept_bytes=col("cut.kept"),
        kept_text=make_valid_utf8(col("cut.kept").cast("string")),
    )


def rank_by_prefix_doubling(phrases: DataFrame) -> DataFrame:
    """Assign the same `group` to positions whose next `width` phrases match, omitting unique positions.

    `position + width` must be non-decreasing within a text. This allows the final step to be shorter
    than a full doubling, with the two halves overlapping.
    """
    ranks = _rerank_suffixes(phrases, "phrase")
    prefix_length = 1
    finished_dfs = []
    while True:
        group = concat_ws(":", lit(prefix_length), "rank").cast("binary")
        finished_dfs.append(
            ranks.where(col("width") <= prefix_length).select(
                "position", group.alias("group")
            )
        )
        active_df = ranks.where(col("width") > prefix_length)
        if active_df.isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs)
        active_df = active_df.withColumn(
            "offset", least(lit(prefix_length), col("width") - prefix_length)
        )
        offset_ranks = ranks.select(
            col("position").alias("later"), col("rank").alias("later_rank")
        )
        rank_pairs = active_df.join(
            offset_ranks, col("position") + col("offset") == col("later")
        )
        ranks = _rerank_suffixes(rank_pairs, "rank", "offset", "later_rank")
        prefix_length = 2 * prefix_length


def _rerank_suffixes(suffixes: DataFrame, *key_columns: str) -> DataFrame:
    """Rank suffixes by `key_columns` and drop those with a unique key. Only distinct keys are sorted."""
    duplicate_keys = suffixes.groupBy(*key_columns).count().where("count > 1")
    suffixes = join_null_safe(
        suffixes,
        with_global_rank(duplicate_keys, "new_rank", *key_columns),
        key_columns,
    )
    return materialize_table(
        suffixes.select("position", "width", col("new_rank").alias("rank"))
    )


def _gram_length(search: RepeatSearch) -> int:
    return max(search.window // 16, 1)


def _find_byte_anchors(search: RepeatSearch, text: bytes) -> Anchors:
    return find_anchors(
        np.frombuffer(text, np.uint8), _gram_length(search), search.reach
    )


def _phrase_fingerprints(search: RepeatSearch, text: bytes) -> np.ndarray:
    """Fingerprint each phrase by hashing the n-grams at its two ends."""
    text = collapse_periodic_runs(text, search.window).text
    anchors = _find_byte_anchors(search, text if len(text) >= search.window else b"")
    return ngram_hashes(anchors.gram_hash, 2).view(np.int64)


def _generate_phrases(search: RepeatSearch, texts: Iterator[tuple]) -> Iterator[tuple]:
    """Yield, in text order, the phrases of every core that has no unique phrase.

    The first phrase of a core carries its leaf. A window's first anchor is within `reach` of its start,
    and its last anchor is within `reach` of its final n-gram.
    """
    core_bytes = search.window - 2 * search.reach - _gram_length(search) + 2
    for digest, original_text, shared_indices, owner in texts:
        text = collapse_periodic_runs(original_text, search.window).text
        anchors = _find_byte_anchors(search, text)
        core_ends = anchors.position.searchsorted(
            anchors.position + core_bytes
        ).tolist()
        offsets = anchors.position.tolist()
        first_windows = anchors.first_window.tolist()

        # A substring that repeats within the text is ranked only at its first occurrence.
        starts_by_leaf, leaves = {}, {}
        for i in _find_fully_shared_cores(shared_indices, core_ends):
            start = first_windows[i]
            end = min(first_windows[i + 1] - 1 + search.window, len(text))
            if end - start >= search.window:
                leaf = leaf_id(offsets[i] - start, text[start:end])
                core_end = offsets[core_ends[i]]
                if leaf not in starts_by_leaf:
                    span_fields = (
                        text[start : offsets[i]],
                        core_end - offsets[i],
                        text[core_end:end],
                        end - start,
                    )
                    leaves[i] = (
                        digest,
                        owner,
                        starts_by_leaf.setdefault(leaf, []),
                        leaf,
                        *span_fields,
                    )
                starts_by_leaf[leaf].append(start)

        for anchor, next_anchor in zip(leaves, [*list(leaves)[1:], len(offsets)]):
            for i in range(anchor, min(next_anchor, core_ends[anchor])):
                yield text[offsets[i] : offsets[i + 1]], core_ends[
                    anchor
                ] - i, *leaves.get(i, _NULL_OCCURRENCE)


def _find_fully_shared_cores(
    shared_indices: list[int], core_ends: list[int]
) -> Iterator[int]:
    """Yield the anchors whose core consists entirely of phrases in `shared_indices`."""
    for i, anchor in enumerate(shared_indices):
        if anchor < len(core_ends) and core_ends[anchor] < len(core_ends):
            last = i + core_ends[anchor] - anchor - 1
            if (
                last < len(shared_indices)
                and shared_indices[last] == core_ends[anchor] - 1
            ):
                yield anchor


def _remove_collapsed_spans(
    search: RepeatSearch, text: bytes, spans: list[list[int]] | None, is_duplicate: bool
) -> tuple:
    """Apply `cut_out` to the collapsed text and map the removed spans back to the original offsets.

    Every byte dropped by collapsing periodic runs falls within these spans.
    """
    collapsed = collapse_periodic_runs(text, search.window)
    _, removed_spans, kept_bytes = cut_out(search, collapsed.text, spans, is_duplicate)
    return (
        len(text),
        [collapsed.original_span(*span) for span in removed_spans],
        kept_bytes,
    )
