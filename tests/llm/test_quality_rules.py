"""Tests for quality metrics against a Python reference, and for per-host boilerplate removal."""

import random
from collections import Counter

import pytest

from ledgerflow.llm.quality_rules import (
    METRIC_COLUMNS,
    QualityRules,
    apply_quality_rules,
)
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    make_random_text,
    collect_checked_rows,
    uses_python_worker,
    words_of,
)

NOTICE = make_random_text("notice", 60)


def compute_expected_metrics(text: str) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def judged(spark) -> list[dict]:
    rng = random.Random(1)
    noise = [
        "".join(rng.choices("ab#🙂 \n\t", k=rng.randint(0, 400))) for _ in range(150)
    ]
    rows = [
        *(
            (n, f"{make_random_text(n, 60)}\n\nPage {n}  OF 9\n{NOTICE}", "busy")
            for n in range(5)
        ),
        *[(5, f"page 77 of 9\n{NOTICE}\nhello", "busy")] * 3,
        *((10 + n, NOTICE, "quiet") for n in range(5)),
        *((20 + n, NOTICE, None) for n in range(6)),
        *[(30, NOTICE, "repeated")] * 9,
        (40, make_random_text(40, 49), "edge"),
        (
            41,
            f"{make_random_text(41, 26)} {make_random_text(0, 13)} {make_random_text(0, 13)}",
            "edge",
        ),
        (
            42,
            f"{make_random_text(42, 25)} {make_random_text(0, 13)} {make_random_text(0, 13)}",
            "edge",
        ),
        *((doc_id, text, None) for doc_id, text in make_edge_case_documents()),
        *(
            (100 + n, text, f"host {n}")
            for n, text in enumerate([*noise, "la " * 100_000])
        ),
    ]
    result_df = apply_quality_rules(make_documents(spark, rows, ", source string"))
    assert not uses_python_worker(result_df)
    return collect_checked_rows(result_df, rows)


def test_metrics_match_reference_implementation(judged):
    for row in judged:
        assert tuple(row[name] for name in METRIC_COLUMNS) == compute_expected_metrics(
            row["text"] or ""
        )
        assert row["n_clean_words"] == len(words_of(row["clean_text"]))
        assert not (row["base_failed"] and row["kept"])


def test_rejects_text_under_50_words_or_over_half_repeated(judged):
    failed_by_id = {row["doc_id"]: row["base_failed"] for row in judged}
    assert [failed_by_id[doc_id] for doc_id in (40, 41, 42, 9001)] == [
        True,
        False,
        True,
        True,
    ]


def test_removes_common_lines_and_rejects_documents_left_too_short(judged):
    by_id = {
        row["doc_id"]: (row["clean_text"], row["n_common_lines"], row["kept"])
        for row in judged
    }
    assert by_id[0] == (f"{make_random_text(0, 60)}\n", 2, True)
    assert by_id[5] == ("hello", 2, False)
    assert by_id[20] == ("", 1, False)
    assert by_id[10] == by_id[30] == (NOTICE, 0, True)


def test_keeps_lines_within_max_line_share(spark):
    rows = [
        (n, NOTICE if n < 6 else make_random_text(n, 50), "host") for n in range(12)
    ]
    docs_df = make_documents(spark, rows, ", origin string")
    result_df = apply_quality_rules(docs_df, "origin", QualityRules(max_line_share=0.5))
    assert all(row["kept"] for row in collect_checked_rows(result_df, rows))


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_checked_rows(
            apply_quality_rules(make_documents(spark, [], ", source string")), []
        )
        == []
    )
