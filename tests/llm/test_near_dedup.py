"""Tests near-duplicate clusters against all-pairs comparison, and BagMinHash against exact weighted Jaccard."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np
import pytest

from ledgerflow.llm.bag_minhash import Bag, compute_signatures, weighted_jaccard
from ledgerflow.llm.near_dedup import mark_near_duplicates
from ledgerflow.llm.overlap_join import find_cross_class_links
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    make_random_text,
    collect_checked_rows,
    words_of,
)


def find_connected_components(
    n_nodes: int, edges: Iterable[Sequence[int]]
) -> set[frozenset[int]]:
    components = {n: frozenset([n]) for n in range(n_nodes)}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def compute_expected_clusters(texts: Sequence[str | None]) -> set[frozenset[int]]:
    shingle_bags = [
        Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for words in map(words_of, texts)
    ]
    sizes = [bag.total() for bag in shingle_bags]

    def is_similar(pair: tuple[int, int]) -> bool:
        smaller, larger = sorted(pair, key=sizes.__getitem__)
        overlap = (shingle_bags[smaller] & shingle_bags[larger]).total()
        return 5 * overlap >= 4 * (sizes[smaller] + sizes[larger] - overlap)

    return find_connected_components(
        len(texts), filter(is_similar, combinations(range(len(texts)), 2))
    )


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_edge_case_texts() -> list[str]:
    """Return variants of one text, a transitive chain, near-duplicate templated pages and repeated phrases."""
    original = make_random_text("original", 200)
    template = make_random_text("template", 150)
    chain = [make_random_text("chain", 120)]
    for step in range(25):
        chain.append(mutate_text(chain[-1], step, 2))
    pages = [f"{template} {make_random_text(n, 10 + n)}" for n in range(90)]
    return [
        original,
        *(mutate_text(original, n, 1 + n % 7) for n in range(120)),
        *chain,
        *pages,
        *(mutate_text(page, n, 1 + n % 6) for n, page in enumerate(pages[::4])),
        *(
            f"{make_random_text('chorus', 8)} " * n_repeats
            for n_repeats in (2, 20, 23, 60)
        ),
        *(
            " ".join(make_random_text("on the threshold", 104).split()[:length])
            for length in (104, 84, 67)
        ),
    ]


@pytest.mark.parametrize("banding", [{}, {"bands": 12, "band_size": 1}])
def test_clusters_match_all_pairs_reference(spark, banding):
    rows = [
        *enumerate([*make_edge_case_texts(), "a b", "a\nb", "b a"]),
        *make_edge_case_documents(),
    ]
    marked_rows = collect_checked_rows(
        mark_near_duplicates(make_documents(spark, rows), **banding), rows
    )
    for members in compute_expected_clusters([row["text"] for row in marked_rows]):
        cluster = [marked_rows[n] for n in members]
        min_doc_id = min(
            (row["doc_id"] for row in cluster if row["doc_id"] is not None),
            default=None,
        )
        assert {(row["class_id"], row["class_size"]) for row in cluster} == {
            (min_doc_id, len(cluster))
        }
        assert [row["doc_id"] for row in cluster if row["kept"]] == [min_doc_id]


def test_exact_join_alone_recovers_clusters_with_small_blocks(spark):
    texts = make_edge_case_texts()
    rows = [(n, n, text.encode()) for n, text in enumerate(texts)]
    nodes = spark.createDataFrame(rows, "node long, root long, text binary")
    edges = find_cross_class_links(nodes, 0.8, 5, block_texts=16).collect()
    assert find_connected_components(len(texts), edges) == compute_expected_clusters(
        texts
    )


@pytest.mark.parametrize(
    "one, other",
    [
        ([1] * 30, [1] * 20),
        ([5], [7]),
        ([1000, 3, 1], [700, 9, 2]),
        ([2, 3, 4, 5, 6], [6, 5, 4, 3, 2]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    rng, paired_bags = np.random.default_rng(1), []
    for _ in range(150):
        elements = np.sort(rng.integers(2**63, size=30, dtype=np.uint64))
        paired_bags += [
            Bag(elements[: len(weights)], np.array(weights)) for weights in (one, other)
        ]
    signatures = compute_signatures(paired_bags, 128)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        weighted_jaccard(*paired_bags[:2]), abs=0.012
    )


def test_signature_is_independent_of_margin_and_other_bags():
    bags = [
        Bag(np.arange(n, dtype=np.uint64), np.arange(1, n + 1)) for n in (1, 7, 300)
    ]
    batch_signatures = compute_signatures(bags, 64, margin=9)
    assert all(
        (compute_signatures([bag], 64, margin=-3)[0] == signature).all()
        for bag, signature in zip(bags, batch_signatures)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_checked_rows(mark_near_duplicates(make_documents(spark, [])), []) == []
    )
