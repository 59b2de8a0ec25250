"""Removes passages that appear in an earlier document, using suffix trees partitioned by word prefix.

Suffixes at anchor positions are grouped by the shortest prefix that keeps the group within the size limit,
so frequent prefixes are extended further than rare ones (as in Mansour et al., "ERA", 2011). Each group is
a subtree of the corpus suffix tree and fits in one task. Its deep internal nodes give the maximal repeats.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    transform,
    xxhash64,
)

from ledgerflow.llm.anchors import Anchors, find_anchors, find_texts_with_shared_anchors
from ledgerflow.llm.documents import document_text, pack_rows, text_digest, unpack_rows
from ledgerflow.llm.repeats import (
    OCCURRENCE_SCHEMA,
    RepeatSearch,
    deduplicate_leaves,
    leaf_id,
    find_repeated_spans,
    remove_spans,
)
from ledgerflow.llm.tables import materialize_table
from ledgerflow.llm.tasks import map_partitions, word_hashes
from ledgerflow.operators.skew import join_null_safe

OUTPUT_COLUMNS = ("n_words", "removed_spans", "kept_text")
_MAX_ID = 2**63 - 1


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, max_group_leaves: int = 500
) -> DataFrame:
    """Add `n_words`, the merged `removed_spans` (word offsets) and `kept_text` (joined by single spaces).

    A word is removed if it is in a window of `min_words` words that also appears in a document with a smaller
    id. First occurrences are therefore kept, as are repeats within a document or across rows with the same id.
    Null ids sort last. Nothing is removed from null or shorter texts. `max_group_leaves` does not affect the result.
    """
    if min_words < 1 or max_group_leaves < 1:
        raise ValueError("min_words and max_group_leaves must be at least 1")
    search = RepeatSearch(min_words, max(min_words // 2, 1), b" ", max_group_leaves)
    text = document_text().cast("binary")
    owner = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    rows = pack_rows(
        docs, OUTPUT_COLUMNS, digest=text_digest(text), text=text, owner=owner
    )

    candidate_texts = find_texts_with_shared_anchors(
        rows,
        lambda content: _find_word_anchors(search, content.split()).gram_hash,
        within_a_text=False,
    )
    occurrences = materialize_table(
        map_partitions(
            candidate_texts, partial(_generate_suffixes, search), OCCURRENCE_SCHEMA
        )
    )
    leaves = partition_by_prefix(
        deduplicate_leaves(occurrences.withColumn("group", lit(b""))), search
    )
    return unpack_rows(
        remove_spans(rows, find_repeated_spans(occurrences, leaves, search), search),
        n_words=col("cut.length"),
        removed_spans=col("cut.spans"),
        kept_text=col("cut.kept").cast("string"),
    )


def partition_by_prefix(leaves: DataFrame, search: RepeatSearch) -> DataFrame:
    """Set each leaf's `group` to the shortest `tail` prefix (1, 2, 4, ... words) whose group fits in a task.

    Prefixes are capped at the length covered by all windows of an anchor, so equal windows share a group.
    """
    max_length = _shared_prefix_length(search)
    prefix_lengths = [2**power for power in range((max_length - 1).bit_length())]

    def get_prefix(n_words: Column) -> Column:
        return call_function(
            "substring_index", col("tail").cast("string"), lit(" "), n_words
        )

    hashes = transform(
        lit(prefix_lengths).cast("array<int>"),
        lambda n_words: xxhash64(get_prefix(n_words)),
    )
    prefixes = leaves.select("leaf", explode(hashes).alias("prefix"))
    skewed_prefixes = (
        prefixes.groupBy("prefix").count().where(col("count") > search.max_group_leaves)
    )
    extensions = (
        join_null_safe(prefixes, skewed_prefixes, ["prefix"])
        .groupBy("leaf")
        .agg(count("*").alias("extensions"))
    )
    n_words = lit([*prefix_lengths, max_length])[
        coalesce("extensions", lit(0)).cast("int")
    ]
    return materialize_table(
        leaves.join(extensions, "leaf", "left").withColumn(
            "group", get_prefix(n_words).cast("binary")
        )
    )


def _shared_prefix_length(search: RepeatSearch) -> int:
    return search.window - search.reach + 1


def _find_word_anchors(search: RepeatSearch, words: list[bytes]) -> Anchors:
    return find_anchors(word_hashes(words), _shared_prefix_length(search), search.reach)


def _generate_suffixes(search: RepeatSearch, texts: Iterator[tuple]) -> Iterator[tuple]:
    for digest, text, shared_anchors, owner in texts:
        words = text.split()
        anchors = _find_word_anchors(search, words)
        positions = anchors.position.tolist()
        first_windows = [*anchors.first_window.tolist(), len(words) - search.window + 1]
        for i in (
            anchor_idx for anchor_idx in shared_anchors if anchor_idx < len(positions)
        ):
            start = first_windows[i]
            end = first_windows[i + 1] - 1 + search.window
            head = b" ".join(words[start : positions[i]])
            tail = b" ".join(words[positions[i] : end])
            yield digest, owner, [start], leaf_id(
                0, head, tail
            ), head, 0, tail, end - start
