"""Tests source mixing against a reference that iteratively redistributes the excess budget of capped sources."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from ledgerflow.llm.mixing import apply_mix_plan, plan_mix
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    make_random_text,
    collect_checked_rows,
    uses_python_worker,
    words_of,
)


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        budget_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        sources_over_cap = {
            source
            for source, weight in uncapped_weights.items()
            if budget_per_weight * weight > 3 * sizes[source]
        }
        if not sources_over_cap:
            return capped_targets | {
                source: budget_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= {source: 3 * sizes[source] for source in sources_over_cap}


def test_plan_meets_targets_with_full_epochs_first_and_is_deterministic(spark):
    doc_counts = {"B": 2, "a": 4000, "b": 600, "\uff5e": 900, "🙂": 700, "": 250}
    rows = [
        (n, make_random_text((source, n), 20 + n % 40), source)
        for source in doc_counts
        for n in range(doc_counts[source])
    ]
    rows += [
        (1, None, "wordless"),
        *((doc_id, text, None) for doc_id, text in make_edge_case_documents()),
    ]
    rows += [(7, make_random_text(7, 30), "one row repeated")] * 1000
    docs = make_documents(spark, rows, ", source string")
    plan_df = plan_mix(docs, [5, 2, 1])
    assert not uses_python_worker(plan_df)
    plan_rows = collect_checked_rows(plan_df, rows)

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    for source, target in compute_expected_targets(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1])))
    ).items():
        source_rows = [row for row in plan_rows if row["source"] == source]
        epochs = target // max(sizes[source], 1)
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row["taken"] == row["n_copies"] * row["size"] and row["size"] == len(
                words_of(row["text"])
            )
            assert epochs <= row["n_copies"] <= min(epochs + 1, 3)
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )

    rerun_rows = collect_checked_rows(plan_mix(docs.repartition(7), [5, 2, 1]), rows)
    assert Counter(tuple(row.values()) for row in rerun_rows) == Counter(
        tuple(row.values()) for row in plan_rows
    )


def test_samples_in_proportion_to_quality_and_excludes_unlisted_sources(spark):
    qualities = [4.0, 1.0, None, float("nan"), -1.0]
    rows = [(n, "word", "listed", qualities[n % 5]) for n in range(25_000)] + [
        (0, "word", "other", 1.0)
    ]
    docs = make_documents(spark, rows, ", source string, quality double")
    weights = spark.createDataFrame(
        [("listed", 1), ("absent", 1)], "source string, weight int"
    )
    mixed_df = apply_mix_plan(
        plan_mix(docs, weights, col("quality"), budget_share=0.04)
    )
    assert mixed_df.columns == docs.columns
    sample_counts = Counter((row.source, row.quality) for row in mixed_df.collect())
    assert (
        sample_counts.keys() == {("listed", 4.0), ("listed", 1.0)}
        and sample_counts.total() == 1000
    )
    assert 3.2 < sample_counts["listed", 4.0] / sample_counts["listed", 1.0] < 4.4


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_checked_rows(
            plan_mix(make_documents(spark, [], ", source string"), [5, 2, 1]), []
        )
        == []
    )
