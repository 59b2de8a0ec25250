"""Tests PII detection against reference regular expressions. All names, addresses and numbers are fictitious."""

import random
import re

import numpy as np
import pytest

from ledgerflow.llm.label_model import CLASS_PRIOR, train_span_classifier
from ledgerflow.llm.personal_data import find_personal_data
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    collect_checked_rows,
    uses_python_worker,
)

AMBIGUOUS_PII_SPANS = {
    "Please call me on (212) 555-0142 today.": ("phone", "(212) 555-0142"),
    "Write to jane [at] example [dot] org soon.": (
        "email",
        "jane [at] example [dot] org",
    ),
    "Their SSN is 219-09-9999.": ("ssn", "219-09-9999"),
    "🙂 We live at 12 Sample Street now.": ("address", "12 Sample Street"),
    "Yesterday Maria Exampleton came.": ("name", "Maria Exampleton"),
    "Ask Dr. Quorra Exampleton.": ("name", "Quorra Exampleton"),
}
NON_PII_TEXTS = [
    "Your order 212-555-0142 has shipped.",
    "See part X-219-09-9999-B.",
    "The GNU General Public License, version 3.",
    "It was near the Paul University gate at dusk.",
    "Neither 999.1.2.3 nor 4111 1111 1111 1112 nor +12 345.",
]
STRICT_PATTERN_TEXTS = [
    "🙂é a.b@c-d.example.org, 10.0.0.255; 4111-1111-1111-1111 or +1 (212) 555-0142.",
    "a@b.c_d@e.f 1.2.3.4.5.6.7.8 0000255.1.1.1 256.1.1.1.1 +4111111111119 1.2.3.4@x.example",
    "7" * 200_000 + " " + "a" * 200_000 + " x@y" + ".z" * 50_000,
    "k@l.example " * 20_000,
]


def is_card(span: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", span)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def find_expected_strict_spans(text: str) -> list[tuple]:
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda span: max(map(int, span.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda span: 9 <= len(re.findall("[0-9]", span)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def found(spark) -> dict[str, list[dict]]:
    rng = random.Random(1)
    alphabets = ["0123456789" * 2 + " -.+(", "012.", "ab.@_- é"]
    fuzz_texts = ["".join(rng.choices(alphabet, k=120)) for alphabet in alphabets * 100]
    rows = [
        *make_edge_case_documents(),
        *enumerate(
            [*AMBIGUOUS_PII_SPANS, *NON_PII_TEXTS, *STRICT_PATTERN_TEXTS, *fuzz_texts]
        ),
    ]
    annotated_df = find_personal_data(make_documents(spark, rows))
    assert not uses_python_worker(annotated_df)
    return {
        row["text"] or "": row["personal_spans"]
        for row in collect_checked_rows(annotated_df, rows)
    }


def test_strict_spans_match_reference_patterns(found):
    for text in found.keys() - {STRICT_PATTERN_TEXTS[2]}:
        strict_spans = [
            (span["kind"], span["start"], span["end"])
            for span in found[text]
            if span["is_strict"]
        ]
        assert strict_spans == find_expected_strict_spans(text)


def test_detects_span_after_long_character_runs_without_stack_overflow(found):
    assert [
        (span["kind"], span["start"]) for span in found[STRICT_PATTERN_TEXTS[2]]
    ] == [("email", 400_002)]


def test_classifier_detects_pii_missed_by_strict_patterns(found):
    for text, expected in AMBIGUOUS_PII_SPANS.items():
        assert [
            (span["kind"], text[span["start"] : span["end"]]) for span in found[text]
        ] == [expected]


def test_no_false_positives_on_non_pii_text(found):
    for text in [
        *NON_PII_TEXTS,
        *(text or "" for _, text in make_edge_case_documents()),
    ]:
        assert found[text] == []


def test_national_number_within_international_number_is_reported_once(found):
    assert [span["kind"] for span in found[STRICT_PATTERN_TEXTS[0]]] == [
        "email",
        "ip",
        "card",
        "phone",
    ]


def test_recovers_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.92, 0.85, 0.75, 0.6])
    true_labels = np.where(rng.random(40_000) < CLASS_PRIOR, 1, -1)
    votes = true_labels[:, None] * np.where(
        rng.random((len(true_labels), 4)) < accuracies, 1, -1
    )
    votes *= rng.random(votes.shape) < 0.7
    vote_patterns = list(zip(*np.unique(votes, axis=0, return_counts=True)))
    classifier = train_span_classifier(vote_patterns, n_labelers=4)

    assert classifier.accuracies == pytest.approx(accuracies, abs=0.02)
    predicted = votes @ classifier.vote_weights + classifier.bias > 0
    assert (predicted == (true_labels > 0)).mean() > (
        (votes.sum(axis=1) > 0) == (true_labels > 0)
    ).mean()


def test_empty_input_returns_no_rows(spark):
    assert collect_checked_rows(find_personal_data(make_documents(spark, [])), []) == []
