"""Test sketches, sampling and name clustering against exact results computed in plain Python."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    floor,
    greatest,
    lit,
    log,
    timestamp_seconds,
    when,
    xxhash64,
)

from ledgerflow.operators import names, quantiles, sampling, sketches
from ledgerflow.reports import senders
from ledgerflow.schemas import SENDER
from ledgerflow.sources.snapshot import read_table
from tests.support.builders import MANY_PARTITIONS, make_transactions, with_settings
from tests.support.compare import assert_same_rows, collect_rows


def collect_transaction_columns(spark, snapshot, *columns) -> list[tuple]:
    return collect_rows(read_table(spark, snapshot, "txn_rows").select(*columns))


def assert_quantiles_within_rank_error(estimates, payments: list[tuple]) -> None:
    amounts_by_sender = defaultdict(list)
    for sender, amount in payments:
        if amount is not None and math.isfinite(amount):
            amounts_by_sender[sender].append(amount)
    estimates = collect_rows(estimates)
    assert {row[0]: row[1] for row in estimates} == {
        key: len(amounts) for key, amounts in amounts_by_sender.items()
    }
    for sender, count, *values in estimates:
        amounts = sorted(amounts_by_sender[sender])
        assert amounts[0] <= values[0] <= values[1] <= values[2] <= amounts[-1]
        for quantile, value in zip(quantiles.TAIL_QUANTILES.values(), values):
            assert bisect_left(amounts, value) <= (quantile + 0.005) * count
            assert bisect_right(amounts, value) >= (quantile - 0.005) * count


def test_approx_sender_quantiles(spark, snapshot):
    estimates = senders.approx_sender_quantiles(spark, snapshot)
    assert_quantiles_within_rank_error(
        estimates, collect_transaction_columns(spark, snapshot, SENDER, "amount")
    )


def test_approx_quantiles_with_skewed_senders_across_partitions(spark):
    df = (
        spark.range(1, 300_000)
        .repartition(60)
        .select(
            floor(log(1.1, "id")).cast("string").alias(SENDER),
            exp(xxhash64("id") / 1e18).alias("amount"),
        )
    )
    assert_quantiles_within_rank_error(
        quantiles.estimate_amount_quantiles(df), collect_rows(df)
    )


def assert_frequent_senders_found(estimates, counts: Counter) -> None:
    total = counts.total()
    estimates_by_sender = {row[0]: row[1:] for row in collect_rows(estimates)}
    assert {name for name, count in counts.items() if count >= 0.01 * total} <= set(
        estimates_by_sender
    )
    for name, (approx_rows, total_rows) in estimates_by_sender.items():
        assert counts[name] >= 0.005 * total and total_rows == total
        assert abs(approx_rows - counts[name]) <= 0.002 * total


def test_approx_heavy_senders(spark, snapshot):
    counts = Counter(
        name
        for (name,) in collect_transaction_columns(spark, snapshot, SENDER)
        if name is not None
    )
    with with_settings(spark, MANY_PARTITIONS):
        assert_frequent_senders_found(
            senders.approx_heavy_senders(spark, snapshot), counts
        )


def test_finds_frequent_senders_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    name = when(bucket < 333, "hot").when(bucket < 343, "").when(bucket < 347, "light")
    df = spark.range(500_000, numPartitions=20).select(
        name.otherwise(F.hex("id")).alias(SENDER)
    )
    assert_frequent_senders_found(
        sketches.find_frequent_senders(df),
        Counter(name for (name,) in collect_rows(df)),
    )


def test_approx_distinct_senders(spark, snapshot):
    senders_by_period = defaultdict(list, {("total", None): []})
    for name, booked_at in collect_transaction_columns(
        spark, snapshot, SENDER, "booked_at"
    ):
        if name is not None and booked_at is not None:
            for period in (
                ("day", booked_at.date()),
                ("month", booked_at.date().replace(day=1)),
                ("total", None),
            ):
                senders_by_period[period].append(name)
    estimates = collect_rows(senders.approx_distinct_senders(spark, snapshot))
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, len(values)) for key, values in senders_by_period.items()],
    )
    for grain, start, _, estimate in estimates:
        exact = len(set(senders_by_period[grain, start]))
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_high_cardinality_distinct_estimates_ignore_duplicates_and_row_order(spark):
    def collect_estimates(df) -> set[int]:
        result = sketches.estimate_distinct_senders(
            sketches.build_daily_sender_sketches(df)
        )
        return {row.approx_senders for row in result.collect()}

    df = spark.range(200_000, numPartitions=1).select(
        F.hex("id").alias(SENDER), timestamp_seconds(lit(0)).alias("booked_at")
    )
    (estimate,) = collect_estimates(df) | collect_estimates(df.union(df).repartition(5))
    assert abs(estimate - 200_000) <= 10_000


def test_audit_sample_draws_up_to_five_rows_per_sender(spark, snapshot):
    rows = collect_transaction_columns(
        spark, snapshot, SENDER, "txn_id", "amount", "path"
    )
    counts = Counter(row[0] for row in rows)
    sample = collect_rows(senders.sender_audit_sample(spark, snapshot))

    def to_multiset(records: list[tuple]) -> Counter:
        """Count rows, comparing amounts as strings so NaN equals itself. Adding 0.0 normalizes -0.0."""
        return Counter(
            (*row[:2], row[2] is not None and str(row[2] + 0.0), row[3])
            for row in records
        )

    assert not to_multiset(sample) - to_multiset(rows)
    assert Counter(row[0] for row in sample) == {
        name: min(count, 5) for name, count in counts.items()
    }
    assert all(
        row[4:] == (counts[row[0]], counts[row[0]] / min(counts[row[0]], 5))
        for row in sample
    )


def test_audit_sample_depends_on_seed_but_not_row_order(spark, sample_snapshot):
    df = read_table(spark, sample_snapshot, "txn_rows")
    sample = collect_rows(sampling.draw_audit_sample(df))
    assert_same_rows(
        sampling.draw_audit_sample(df.repartition(5).sortWithinPartitions("memo")),
        sample,
    )
    assert set(collect_rows(sampling.draw_audit_sample(df, seed=1))) != set(sample)


def test_duplicate_rows_are_sampled_uniformly(spark):
    """Each sender has ten identical and ten distinct rows, so the sampled duplicate count is hypergeometric."""
    n_senders = 4000
    df = spark.range(20 * n_senders).select(
        floor(col("id") / 20).cast("string").alias(SENDER),
        greatest(col("id") % 20, lit(9)).alias("txn_id"),
        lit(1.0).alias("amount"),
        lit("a.csv").alias("path"),
    )
    duplicate_counts = (
        sampling.draw_audit_sample(df).groupBy(SENDER).agg(count_if(col("txn_id") == 9))
    )
    observed = Counter(count for _, count in collect_rows(duplicate_counts))
    for count in range(6):
        expected = (
            n_senders
            * math.comb(10, count)
            * math.comb(10, 5 - count)
            / math.comb(20, 5)
        )
        assert abs(observed[count] - expected) <= 4 * math.sqrt(expected)


def group_names_brute_force(counts: Counter) -> list[tuple]:
    def is_within_one_edit(left: str, right: str) -> bool:
        shorter, longer = sorted((left.lower(), right.lower()), key=len)
        pos = next(
            (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
        )
        return len(longer) - len(shorter) <= 1 and longer[pos + 1 :] in (
            shorter[pos:],
            shorter[pos + 1 :],
        )

    groups = {name: {name} for name in counts}
    for left, right in combinations(counts, 2):
        if is_within_one_edit(left, right):
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return [
        (
            name,
            min(group, key=lambda n: (-counts[n], n)),
            len(group),
            sum(counts[n] for n in group),
        )
        for name, group in groups.items()
    ]


def test_misspelt_sender_groups_match_brute_force(spark, snapshot):
    counts = Counter(
        name
        for (name,) in collect_transaction_columns(spark, snapshot, SENDER)
        if name is not None
    )
    assert_same_rows(
        senders.misspelt_sender_groups(spark, snapshot), group_names_brute_force(counts)
    )


def test_clustering_matches_single_edits_anywhere_in_long_names_but_not_transpositions(
    spark,
):
    rng, spellings = random.Random(4), ["", "\U0001f600", "xy", "yx"]
    for length in (255, 256, 257, 512, 513):
        for pos in {0, 254, 255, 256, 257, length - 1, length} & set(range(length + 1)):
            for inserted, n_removed in (("\U0001f600", 0), ("#", 1), ("##", 1)):
                name = "".join(rng.choices("abcÉ ", k=length))
                spellings += [
                    name,
                    (name[:pos] + inserted + name[pos + n_removed :]).upper(),
                ]
    groups = names.cluster_misspelt_names(
        make_transactions(spark, [{"sender": name} for name in spellings])
    )
    assert_same_rows(groups, group_names_brute_force(Counter(spellings)))
