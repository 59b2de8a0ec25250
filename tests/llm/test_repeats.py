"""Tests for suffix-array and suffix-tree deduplication against a brute-force index of all windows."""

import random
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pytest

from ledgerflow.llm import anchors
from ledgerflow.llm.periodic_runs import collapse_periodic_runs
from ledgerflow.llm.repeats import RepeatSearch
from ledgerflow.llm.substring_dedup import partition_by_prefix, remove_repeated_passages
from ledgerflow.llm.subtrees import Suffix, iter_internal_nodes
from ledgerflow.llm.suffix_array_dedup import (
    rank_by_prefix_doubling,
    remove_repeated_bytes,
)
from ledgerflow.llm.tasks import ngram_hashes
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    make_random_text,
    collect_checked_rows,
    words_of,
)


def build_coverage_mask(length: int, starts: Sequence[int], window: int) -> list[bool]:
    mask = [False] * length
    for start in starts:
        mask[start : start + window] = [True] * window
    return mask


def mask_to_spans(mask: Sequence[bool]) -> list[dict]:
    runs = (
        list(run)
        for is_covered, run in groupby(range(len(mask)), mask.__getitem__)
        if is_covered
    )
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def make_overlapping_texts(
    symbols: Sequence[str], separator: str, window: int
) -> list[str]:
    """Generate texts with overlapping, roughly window-sized fragments, periodic runs and borderline repeats."""
    rng = random.Random(window)
    source = rng.choices(symbols, k=12 * window)
    boundary = rng.choices(symbols, k=2 * window)

    def sample_fragment() -> list[str]:
        start = rng.randrange(len(source))
        length = rng.randint(window // 2, window * 3 // 2)
        return source[start : start + length] + rng.choices(symbols, k=3)

    shared = rng.choices(symbols, k=window + 2)
    texts = [
        *(sample_fragment() + sample_fragment() for _ in range(40)),
        *(
            rng.choices(symbols, k=n) + shared[n % 5 :] + rng.choices(symbols, k=n)
            for n in range(30)
        ),
        *([str(n), *boundary[:window], str(n)] for n in range(2)),
        *([str(n), *boundary[window + 1 :], str(n)] for n in range(2)),
        *(
            [letter] * length
            for letter, length in zip(
                "WXYYZ", (window, window + 1, window, 5 * window, 9)
            )
        ),
        list("PQRSTUV") * window,
        list("RSTUVPQ") * window,
    ]
    rng.shuffle(texts)
    return [separator.join(text) for text in texts]


@pytest.mark.parametrize(
    "window, max_group_leaves, symbols",
    [(400, 500, "abé日 "), (400, 3, "abé"), (12, 2, "ab")],
)
def test_removes_all_occurrences_of_repeated_byte_windows(
    spark, window, max_group_leaves, symbols
):
    rows = [
        *enumerate(make_overlapping_texts(symbols, "", window)),
        *make_edge_case_documents(),
    ]
    encoded_texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[pos : pos + window]
        for text in encoded_texts
        for pos in range(len(text) - window + 1)
    )
    for row in collect_checked_rows(
        remove_repeated_bytes(make_documents(spark, rows), window, max_group_leaves),
        rows,
    ):
        text = (row["text"] or "").encode()
        starts = [
            pos for pos in range(len(text)) if counts[text[pos : pos + window]] > 1
        ]
        mask = build_coverage_mask(len(text), starts, window)
        assert (row["n_bytes"], row["removed_spans"]) == (
            len(text),
            mask_to_spans(mask),
        )
        assert row["kept_bytes"] == bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        assert row["kept_text"].replace("\ufffd", "") == row["kept_bytes"].decode(
            errors="ignore"
        )


def test_collapsing_periodic_runs_preserves_repeated_spans():
    def find_repeated_spans(texts: Sequence[bytes], window: int) -> list[list[tuple]]:
        ngrams = [
            [text[pos : pos + window] for pos in range(len(text) - window + 1)]
            for text in texts
        ]
        counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
        starts = (
            [pos for pos, ngram in enumerate(doc_ngrams) if counts[ngram] > 1]
            for doc_ngrams in ngrams
        )
        spans = (
            mask_to_spans(build_coverage_mask(len(text), doc_starts, window))
            for text, doc_starts in zip(texts, starts)
        )
        return [
            [(span["start"], span["end"]) for span in doc_spans] for doc_spans in spans
        ]

    rng, n_removed_bytes = random.Random(2), 0
    for window in [2, 3, 5, 12] * 200:
        patterns = [
            bytes(rng.choices(b"abcdef", k=rng.randint(1, window + 2)))
            for _ in range(9)
        ]
        runs = [
            pattern * rng.choice([1, 1, 2, window, rng.randint(3, 90)])
            for pattern in patterns
        ]
        texts = [b"".join(runs[:6]), b"".join(runs[5:])[1:], b""]
        collapsed_docs = [collapse_periodic_runs(text, window) for text in texts]
        collapsed_spans = find_repeated_spans(
            [doc.text for doc in collapsed_docs], window
        )
        restored = [
            [doc.original_span(*span) for span in spans]
            for doc, spans in zip(collapsed_docs, collapsed_spans)
        ]
        assert restored == find_repeated_spans(texts, window)
        n_removed_bytes += collapsed_docs[0].lost[-1]
    assert n_removed_bytes > 50_000


def test_removes_large_padding_runs_at_exact_byte_offsets(spark):
    before, between, after = (
        make_random_text(seed, 900) for seed in ("before", "between", "after")
    )
    zeros = "0" * 20_000_000
    divider = "-=" * 2_000_000 + "-"
    text = before + zeros + between + divider + after
    docs_df = make_documents(
        spark, [(1, text), (2, "x" + "0" * 400), (3, "y" + "0" * 399)]
    )
    deduplicated_df = remove_repeated_bytes(docs_df).select(
        "doc_id", "n_bytes", "removed_spans", "kept_text"
    )
    spans = [(text.index(run), text.index(run) + len(run)) for run in (zeros, divider)]
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (1, len(text), spans, before + between + after),
        (2, 401, [(1, 401)], "x"),
        (3, 400, [], "y" + "0" * 399),
    ]


@pytest.mark.parametrize(
    "window, max_group_leaves, symbols",
    [(50, 500, "abcdé"), (50, 3, "ab"), (7, 2, "ab")],
)
def test_keeps_repeated_word_window_only_in_first_document(
    spark, window, max_group_leaves, symbols
):
    texts = make_overlapping_texts([*symbols, "a\x01"], " ", window)
    rows = [
        *enumerate([*texts, *(text.replace(" ", "\n ") for text in texts[:9])]),
        *make_edge_case_documents(),
    ]
    first_doc_ids = defaultdict(lambda: float("inf"))
    for doc_id, words in (
        (doc_id, tuple(words_of(text))) for doc_id, text in rows if doc_id is not None
    ):
        for ngram in (
            words[pos : pos + window] for pos in range(len(words) - window + 1)
        ):
            first_doc_ids[ngram] = min(first_doc_ids[ngram], doc_id)
    for row in collect_checked_rows(
        remove_repeated_passages(make_documents(spark, rows), window, max_group_leaves),
        rows,
    ):
        words, current_id = tuple(words_of(row["text"])), (
            float("inf") if row["doc_id"] is None else row["doc_id"]
        )
        starts = [
            pos
            for pos in range(len(words))
            if first_doc_ids[words[pos : pos + window]] < current_id
        ]
        mask = build_coverage_mask(len(words), starts, window)
        assert (row["n_words"], row["removed_spans"]) == (
            len(words),
            mask_to_spans(mask),
        )
        assert row["kept_text"] == " ".join(
            word for word, is_removed in zip(words, mask) if not is_removed
        )


def test_prefix_doubling_groups_positions_by_identical_phrase(spark):
    text = bytes(random.Random(1).choices(b"ab", k=200))
    rows = [
        (pos, text[pos : pos + 1], min(7, len(text) - pos)) for pos in range(len(text))
    ]
    phrases_df = spark.createDataFrame(rows, "position long, phrase binary, width int")
    ranked_rows = rank_by_prefix_doubling(phrases_df).collect()
    counts = Counter(text[pos : pos + 7] for pos in range(len(text) - 6))
    group_by_pos = {
        pos: bytes(group) for pos, group in ranked_rows if pos < len(text) - 6
    }
    assert group_by_pos.keys() == {
        pos for pos in range(len(text)) if counts[text[pos : pos + 7]] > 1
    }
    pairs = {(group, text[pos : pos + 7]) for pos, group in group_by_pos.items()}
    assert (
        len(pairs)
        == len(set(group_by_pos.values()))
        == sum(count > 1 for count in counts.values())
    )


def test_skewed_groups_are_partitioned_by_longer_prefix(spark):
    prefixes = {
        b"x y z": b"x",
        b"a y z": b"a y",
        b"a b c d e": b"a b c d",
        b"a b e f g": b"a b e f",
    }
    rows = [(leaf, leaf + b" on" * 30) for leaf in prefixes]
    leaves_df = spark.createDataFrame(rows, "leaf binary, tail binary")
    grouped_df = partition_by_prefix(
        leaves_df, RepeatSearch(50, 25, b" ", max_group_leaves=1)
    )
    assert {
        bytes(row.leaf): bytes(row.group) for row in grouped_df.collect()
    } == prefixes


def test_finds_internal_nodes_of_suffix_tree():
    nodes = iter_internal_nodes(
        Suffix(b"banana"[pos:], b"", None, b"") for pos in range(6)
    )
    leaf_counts = {
        node.leaves[0].symbols[: node.depth]: len(node.leaves) for node in nodes
    }
    assert leaf_counts == {b"": 6, b"a": 3, b"ana": 2, b"na": 2}


@pytest.mark.parametrize("step", [1, 7, 1000])
def test_anchors_are_window_minimizers_for_any_batch_size(monkeypatch, step):
    monkeypatch.setattr(anchors, "WINDOWS_AT_A_TIME", step)
    symbols = np.random.default_rng(1).integers(2, size=300)
    hashes = ngram_hashes(symbols, 4).astype(np.uint32)
    expected = {}
    for start in range(len(hashes) - 19):
        expected.setdefault(start + hashes[start : start + 20].argmin(), start)
    actual = anchors.find_anchors(symbols, 4, 20)
    assert list(zip(actual.position, actual.first_window)) == list(expected.items())


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert collect_checked_rows(remove(make_documents(spark, [])), []) == []
