"""Test that operators return the same results on the code paths for groups too large for one task."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from ledgerflow.operators import (
    activity,
    audits,
    layouts,
    ordering,
    outliers,
    quantiles,
)
from ledgerflow.operators.components import find_connected_components
from ledgerflow.operators.records import (
    with_record_numbers,
    lines_to_numbered_records,
    lines_to_records,
)
from ledgerflow.reports import load_sql
from ledgerflow.sources.snapshot import read_ledger_entries, read_table
from tests.support.builders import (
    MANY_PARTITIONS,
    make_transactions_from_amounts,
    with_settings,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with with_settings(spark, MANY_PARTITIONS):
        yield


def test_running_totals_and_maxima_span_partitions(spark):
    rng = random.Random(1)
    values = [None] * 60 + [
        rng.choice([None, rng.randrange(2**55)]) for _ in range(140)
    ]
    df = spark.createDataFrame(
        rng.sample(list(enumerate(values)), 200), "place int, value long"
    )
    totals = accumulate((value or 0 for value in values), initial=0)
    maxima = (max(filter(None, values[:i]), default=None) for i in range(200))
    assert_same_rows(
        ordering.with_preceding_sums(df, ["place"], total=col("value")),
        zip(range(200), values, totals),
    )
    assert_same_rows(
        ordering.with_preceding_maxima(df, ["place"], greatest=col("value")),
        zip(range(200), values, maxima),
    )


def test_quartiles_for_large_groups_match_sql(spark, snapshot):
    result = quantiles.compute_amount_quartiles(
        read_table(spark, snapshot, "txn_rows"), max_group_rows=20
    )
    assert_matches_sql(result, load_sql("sender_amount_quartiles"), snapshot)


def test_sigma_clipping_for_large_groups_matches_sql(spark, snapshot):
    result = outliers.compute_sigma_clipped_stats(
        read_table(spark, snapshot, "txn_rows"), max_group_rows=20
    )
    assert_matches_sql(result, load_sql("clipped_sender_stats"), snapshot)


@pytest.mark.parametrize("max_group_rows", [1, 1000])
def test_sigma_clipping_stops_after_ten_iterations(spark, max_group_rows):
    amounts = {"steep": [1.0, 2.0] * 20 + [100.0**power for power in range(1, 13)]}
    (result,) = outliers.compute_sigma_clipped_stats(
        make_transactions_from_amounts(spark, amounts), 3, 10, max_group_rows
    ).collect()
    assert (result.n_kept, result.n_dropped, result.n_rounds) == (42, 10, 10)


def test_record_numbering_is_consistent_for_large_files(spark, snapshot):
    lines = read_table(spark, snapshot, "inbox_lines")
    expected = collect_rows(with_record_numbers(lines_to_records(lines)))
    assert_same_rows(lines_to_numbered_records(lines, max_group_rows=5), expected)


def test_finds_duplicates_among_large_files(spark, snapshot):
    records = lines_to_records(read_table(spark, snapshot, "landed_lines"))
    result = layouts.duplicate_files(records, max_group_rows=2)
    assert_matches_sql(result, load_sql("duplicate_files"), snapshot)


def test_sessionization_and_gap_detection_span_partitions(spark, snapshot):
    outcomes = activity.extract_log_outcomes(read_table(spark, snapshot, "log_lines"))
    assert_matches_sql(
        activity.processing_runs(outcomes), load_sql("processing_runs"), snapshot
    )
    objects = read_table(spark, snapshot, "store_objects")
    entries = read_ledger_entries(spark, snapshot)
    gaps = audits.landing_number_gaps(objects, entries)
    assert_matches_sql(gaps, load_sql("landing_number_gaps"), snapshot)


@pytest.mark.parametrize(
    "max_task_links", [0, 401, 10_000], ids=["never", "in mid-run", "at once"]
)
def test_long_chains_stars_and_cycles_each_form_one_component(spark, max_task_links):
    chain = random.Random(2).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 600))]
    edges += [(700, 701), (701, 702), (702, 700), (800, 800)]
    components = find_connected_components(
        spark.createDataFrame(edges, "node long, hub long"), max_task_links
    )
    expected = [(node, 0) for node in range(1, 300)] + [(701, 700), (702, 700)]
    assert_same_rows(
        components, expected + [(node, 500) for node in (*range(501, 600), 999)]
    )
