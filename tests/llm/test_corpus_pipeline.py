"""Tests the pipeline stages in sequence on a corpus with known data quality issues."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from ledgerflow.llm.tables import materialize_table
from tests.llm.corpora import make_documents, make_edge_case_documents, make_random_text

CLEAN = range(120)
JUNK = range(200, 260)
COPY = 300
NEAR_COPY = 301


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    rows = [
        *((n, make_random_text(n, 100), "abc"[n % 3]) for n in CLEAN),
        # Deliberately garbled texts.
        *((n, make_random_text(n, 100).upper().replace(" ", "?? "), "a") for n in JUNK),
        (COPY, make_random_text(1, 100).replace(" ", "\n", 1), "a"),
        (NEAR_COPY, make_random_text(2, 102), "b"),
        *((doc_id, text, None) for doc_id, text in make_edge_case_documents()),
    ]
    output_columns = {name: lit(name) for name in ("score", "kept", "class_id", "size")}
    docs = make_documents(spark, rows, ", source string").withColumns(output_columns)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(n, int(n in CLEAN)) for n in [*CLEAN[:80], *JUNK[:45]]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_outputs_expected_documents(spark, corpus):
    docs, id_counts = spark.read.parquet(f"{corpus}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes, docs = docs.dtypes, materialize_table(stage(spark, docs, corpus))
        assert docs.dtypes == input_dtypes or name == "bpe_round_trip"
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))
    filtered, exact_deduped, near_deduped, mixed, encoded = id_counts

    assert filtered.keys() >= {*CLEAN, COPY, NEAR_COPY} and filtered.keys().isdisjoint(
        JUNK
    )
    assert (
        exact_deduped[COPY],
        exact_deduped[NEAR_COPY],
        exact_deduped[9006],
        filtered[9006],
    ) == (0, 1, 2, 3)
    assert near_deduped.keys() >= set(CLEAN) and NEAR_COPY not in near_deduped
    assert mixed.keys() <= near_deduped.keys() and {mixed[n] for n in CLEAN[::3]} == {3}
    assert encoded == mixed


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents(spark, [], ", source string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
