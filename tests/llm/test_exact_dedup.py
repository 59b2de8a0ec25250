"""Tests exact deduplication against a reference that groups by whitespace-normalised text."""

import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from ledgerflow.llm.exact_dedup import (
    POLYNOMIALS,
    compute_fingerprints,
    mark_exact_duplicates,
)
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    make_random_text,
    collect_checked_rows,
)


def assert_grouped_by_exact_text(marked_rows: list[dict]) -> None:
    groups = defaultdict(list)
    for row in marked_rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row["text"] or "")].append(row)
    for group in groups.values():
        min_doc_id = min(
            (row["doc_id"] for row in group if row["doc_id"] is not None), default=None
        )
        assert {(row["keep_id"], row["group_size"]) for row in group} == {
            (min_doc_id, len(group))
        }
        assert [row["doc_id"] for row in group if row["kept"]] == [min_doc_id]


def test_keeps_one_row_per_distinct_text(spark):
    long_text = make_random_text("long", 70_000)
    rows = [
        *make_edge_case_documents(),
        *enumerate(
            ["a b", "a\tb", "a \r\n b", " a b", "a b ", "A b", "a\u00a0b", "\0", "\0\0"]
        ),
        (20, long_text.replace(" ", " \n")),
        (21, long_text[:-1] + "!"),
        *((100 + n, "a third of all rows") for n in range(30)),
    ]
    docs = make_documents(spark, rows).withColumn("KEPT", lit("replaced"))
    assert_grouped_by_exact_text(
        collect_checked_rows(mark_exact_duplicates(docs), rows)
    )


def test_colliding_fingerprints_do_not_merge_texts(spark):
    rows = list(enumerate(["abcd", "abdc", "dcba", "abdc", "dcba", "abcd", "badc"]))
    marked_df = mark_exact_duplicates(
        make_documents(spark, rows), chunk_bytes=2, polynomials=[(1, 7)]
    )
    assert_grouped_by_exact_text(collect_checked_rows(marked_df, rows))


@pytest.mark.parametrize("chunk_bytes", [3, 4096])
def test_chunked_fingerprint_matches_full_text_polynomial_hash(spark, chunk_bytes):
    content = f"é🙂 {make_random_text(1, 40)}".encode()
    texts = spark.createDataFrame([(1, content.decode())], "key long, text string")
    expected_hashes = [
        sum(byte * base**i for i, byte in enumerate(content)) % prime
        for base, prime in POLYNOMIALS
    ]
    assert compute_fingerprints(texts, chunk_bytes).first().fingerprint == [
        len(content),
        *expected_hashes,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_checked_rows(mark_exact_duplicates(make_documents(spark, [])), []) == []
    )
