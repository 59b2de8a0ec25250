"""Finds exact repeated spans in groups of indexed suffixes and removes them from the texts.

An indexed suffix is a *leaf*. It stores the text segment covered by its anchor's windows: a `head` before
the anchor, `core` symbols known to be shared by its whole `group`, and a `tail`. Identical segments have
the same `leaf` id and are deduplicated, so a passage's cost does not depend on how many texts contain it.

A segment is removed if it also occurs with a smaller `owner` or, when owners are null, anywhere else.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    when,
)

from ledgerflow.llm.subtrees import Suffix, find_maximal_repeats
from ledgerflow.llm.tables import materialize_table
from ledgerflow.llm.tasks import map_columns, map_partitions
from ledgerflow.operators.skew import join_null_safe, split_skewed_groups

# A leaf's occurrences in the text identified by `digest`; `starts` holds its segment's start offsets.
OCCURRENCE_SCHEMA = (
    "digest binary, owner long, starts array<int>, "
    "leaf binary, head binary, core int, tail binary, length int"
)
_LEAF_COLUMNS = ("group", "leaf", "head", "core", "tail", "length")

# Each leaf in a skewed group has its windows split across at most this many narrower leaves.
NARROWING_FACTOR = 10


@dataclass(frozen=True)
class RepeatSearch:
    """Settings for finding repeats of `window` symbols: words if `separator` is a space, bytes if it is empty.

    An anchor lies within the first `reach` symbols of its windows. A task holds at most `max_group_leaves`
    leaves per group.
    """

    window: int
    reach: int
    separator: bytes
    max_group_leaves: int

    def symbols(self, content: bytes) -> Sequence:
        """Split a text into words, or return its bytes if there is no separator."""
        return content.split() if self.separator else content

    def content(self, symbols: Sequence) -> bytes:
        """Join symbols back into text."""
        return self.separator.join(symbols) if self.separator else symbols


def leaf_id(tag: int, *parts: bytes) -> bytes:
    """Return a 128-bit BLAKE2b digest of an integer tag and length-prefixed byte strings."""
    payload = b"".join(b"%d:%s" % (len(part), part) for part in parts)
    return hashlib.blake2b(b"%d,%s" % (tag, payload), digest_size=16).digest()


def deduplicate_leaves(occurrences: DataFrame) -> DataFrame:
    """Return one row per leaf, with its smallest owner (`first_owner`) and occurrence count (`uses`)."""
    aggregations = F.min("owner").alias("first_owner"), F.sum(size("starts")).alias(
        "uses"
    )
    return materialize_table(occurrences.groupBy(*_LEAF_COLUMNS).agg(*aggregations))


def find_repeated_spans(
    occurrences: DataFrame, leaves: DataFrame, search: RepeatSearch
) -> DataFrame:
    """Return spans (`digest`, `start`, `end`) whose union covers exactly the repeated windows.

    Skewed groups typically occur at the boundary of a passage shared by many texts. Their leaves are split
    recursively into narrower ones with longer cores and thus smaller groups, down to single windows if needed.
    """
    non_skewed, skewed = split_skewed_groups(leaves, ["group"], search.max_group_leaves)
    columns = ("group", "leaf", "first_owner", "head", "core", "tail")
    groups = (
        non_skewed.select(*columns).repartition("group").sortWithinPartitions("group")
    )
    leaf_spans = map_partitions(
        groups,
        partial(_find_repeats_in_groups, search),
        "leaf binary, start int, end int",
    )
    if skewed is not None:
        sub_search = replace(search, reach=-(-search.reach // NARROWING_FACTOR))
        schema = f"{OCCURRENCE_SCHEMA}, group binary"
        sub_occurrences = materialize_table(
            map_partitions(
                skewed.select(*columns), partial(_narrow_leaves, sub_search), schema
            )
        )
        spans = find_repeated_spans(
            sub_occurrences, deduplicate_leaves(sub_occurrences), sub_search
        )
        # Every window of a leaf contains its anchor, so the repeated windows merge into a single span.
        leaf_spans = leaf_spans.union(
            spans.groupBy("digest").agg(F.min("start"), F.max("end"))
        )

    duplicate_leaves = leaves.where("uses > 1").select("leaf", "first_owner", "uses")
    matches = join_null_safe(
        occurrences,
        materialize_table(duplicate_leaves.join(leaf_spans, "leaf", "full")),
        ["leaf"],
    )
    start = when(_is_duplicate(), 0).otherwise(col("start"))
    end = when(_is_duplicate(), col("length")).otherwise(col("end"))
    matches = matches.where(end.isNotNull()).withColumn("at", explode("starts"))
    return matches.select(
        "digest", (col("at") + start).alias("start"), (col("at") + end).alias("end")
    )


def cut_out(
    search: RepeatSearch, text: bytes, spans: list[list[int]] | None, is_duplicate: bool
) -> tuple:
    """Remove `spans` from a text and return its original length, the merged spans and the remaining text.

    A duplicate text is removed entirely if it is at least one window long.
    """
    symbols, merged_spans = search.symbols(text), []
    if is_duplicate and len(symbols) >= search.window:
        spans = [[0, len(symbols)]]
    for start, end in sorted(spans or ()):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = merged_spans[-1][0], max(end, merged_spans[-1][1])
        else:
            merged_spans.append((start, end))
    bounds = [0, *chain.from_iterable(merged_spans), len(symbols)]
    kept_segments = (
        search.content(symbols[start:end])
        for start, end in zip(bounds[::2], bounds[1::2])
        if start < end
    )
    return len(symbols), merged_spans, search.separator.join(kept_segments)


def remove_spans(
    rows: DataFrame,
    spans: DataFrame,
    search: RepeatSearch,
    remove_fn: Callable[..., tuple] = cut_out,
) -> DataFrame:
    """Add a `cut` struct column to rows that have `digest`, `owner` and `text`.

    The struct holds the text's `length`, the merged `spans` that were removed and the `kept` text. Exact
    duplicates of a whole text were indexed only once, so they are removed here.
    """
    text_counts = rows.groupBy("digest").agg(
        F.min("owner").alias("first_owner"), count("*").alias("uses")
    )
    spans_by_text = spans.groupBy("digest").agg(
        collect_list(array("start", "end")).alias("spans")
    )
    rows = join_null_safe(
        rows,
        materialize_table(
            text_counts.where("uses > 1").join(spans_by_text, "digest", "full")
        ),
        ["digest"],
        "left",
    )
    schema = "struct<length:long, spans:array<struct<start:int, end:int>>, kept:binary>"
    return rows.withColumn(
        "cut",
        map_columns(
            partial(remove_fn, search), schema, "text", "spans", _is_duplicate()
        ),
    )


def total_span_length(spans: Column) -> Column:
    """Return the total number of symbols in an array of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


def _is_duplicate() -> Column:
    return coalesce(col("owner") > col("first_owner"), col("uses") > 1, lit(False))


def _find_repeats_in_groups(
    search: RepeatSearch, leaves: Iterator[tuple]
) -> Iterator[tuple[bytes, int, int]]:
    for _, group_leaves in groupby(leaves, key=lambda leaf: leaf[0]):
        _, ids, owners, heads, core_lengths, tails = zip(*group_leaves)
        if len(ids) > 1:
            reversed_heads = (search.symbols(head)[::-1] for head in heads)
            suffixes = list(
                map(Suffix, map(search.symbols, tails), reversed_heads, owners, ids)
            )
            for suffix, left, right in find_maximal_repeats(
                suffixes, search.window - core_lengths[0]
            ):
                yield suffix.leaf, len(suffix.before) - left, len(
                    suffix.before
                ) + core_lengths[0] + right


def _narrow_leaves(search: RepeatSearch, leaves: Iterator[tuple]) -> Iterator[tuple]:
    """Split each leaf by bucketing its windows on their start-to-anchor distance, with bucket width `reach`.

    The symbols shared by all windows in a bucket become the narrower leaf's core and determine its group key.
    """
    for group, leaf, owner, head, core_length, tail in leaves:
        head = search.symbols(head)
        tail = search.symbols(tail)
        non_core_length = search.window - core_length
        distances = range(non_core_length - len(tail), len(head) + 1)
        for bucket, bucket_distances in groupby(
            distances, key=lambda distance: distance // search.reach
        ):
            bucket_distances = list(bucket_distances)
            left = bucket * search.reach
            right = max(non_core_length - left - search.reach + 1, 0)
            start = len(head) - bucket_distances[-1]
            core_start = len(head) - left
            end = non_core_length - bucket_distances[0]
            new_group = leaf_id(
                bucket,
                group,
                search.content(head[core_start:]),
                search.content(tail[:right]),
            )
            new_head = search.content(head[start:core_start])
            new_tail = search.content(tail[right:end])
            new_leaf = leaf_id(0, new_group, new_head, new_tail)
            length = search.window + len(bucket_distances) - 1
            yield leaf, owner, [
                start
            ], new_leaf, new_head, left + core_length + right, new_tail, length, new_group
