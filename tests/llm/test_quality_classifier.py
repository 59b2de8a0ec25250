"""Tests k-nearest-neighbour quality scores against a brute-force cosine similarity search."""

import numpy as np
import pytest

from ledgerflow.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    term_vector,
)
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    make_random_text,
    collect_checked_rows,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_synthetic_text(doc_id: int) -> str:
    """Return clean text for even ids and one of three kinds of low-quality text for odd ids."""
    text = make_random_text(doc_id, 40 + doc_id % 50)
    low_quality_texts = (
        text.upper().replace(" ", "?? "),
        text.replace(" ", " ~~ "),
        f"{make_random_text(doc_id, 2)} " * 40,
    )
    return low_quality_texts[doc_id % 3] if doc_id % 2 else text


@pytest.fixture(scope="module")
def model_and_scores(spark):
    rows = [
        *((n, make_synthetic_text(n)) for n in range(400)),
        *make_edge_case_documents(),
    ]
    labels = [
        *((n, 1 - n % 2) for n in range(200)),
        (0, 1),
        (None, 0),
        (201, None),
        (202, 7),
        (10**9, 0),
    ]
    docs = make_documents(spark, rows)
    model = fit_quality_model(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=150
    )
    return model, collect_checked_rows(score_quality(docs, model, neighbours=9), rows)


def test_classifies_held_out_documents_correctly(model_and_scores):
    model, scored_rows = model_and_scores
    assert len(model.labels) == 150
    held_out_rows = [row for row in scored_rows if row["doc_id"] in range(200, 400)]
    assert all(row["predicted"] == 1 - row["doc_id"] % 2 for row in held_out_rows)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scored_rows
    )


def test_score_is_weighted_vote_of_nearest_neighbours(spark):
    rows = [(n, make_random_text(n, 30)) for n in range(200)]
    docs = make_documents(spark, rows)
    model = fit_quality_model(
        docs, spark.createDataFrame([(n, n % 2) for n in range(60)], LABEL_SCHEMA)
    )
    for row in collect_checked_rows(score_quality(docs, model, neighbours=5), rows):
        vector = term_vector(row["text"].encode()) @ model.projection
        similarities = model.vectors @ vector / np.linalg.norm(vector)
        neighbour_indices = similarities.argsort()[-5:]
        expected = np.average(
            model.labels[neighbour_indices],
            weights=similarities[neighbour_indices] ** 4,
        )
        assert row["score"] == pytest.approx(expected, abs=1e-8)


def test_score_includes_all_tied_neighbours(spark):
    rows = [(n, "the very same text") for n in range(4)]
    docs = make_documents(spark, rows)
    model = fit_quality_model(
        docs, spark.createDataFrame([(0, 1), (1, 0), (2, 0), (3, 0)], LABEL_SCHEMA)
    )
    assert {
        row["score"]
        for row in collect_checked_rows(score_quality(docs, model, neighbours=1), rows)
    } == {0.25}


def test_accepts_all_documents_when_training_set_is_empty(spark):
    model = fit_quality_model(
        make_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    rows = make_edge_case_documents()
    scored_rows = collect_checked_rows(
        score_quality(make_documents(spark, rows), model), rows
    )
    assert {(row["score"], row["predicted"]) for row in scored_rows} == {(0.5, 1)}
    assert (
        collect_checked_rows(score_quality(make_documents(spark, []), model), []) == []
    )
