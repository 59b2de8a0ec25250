"""Tests for computing and merging per-sender summary statistics."""

import math
import statistics
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.operators import summaries
from ledgerflow.schemas import SENDER
from tests.support.builders import (
    make_transactions_from_amounts,
    make_transactions,
    utc,
)
from tests.support.compare import assert_same_rows, collect_rows


def compute_expected_summary(amounts: list[float | None]) -> tuple:
    non_null_amounts = [amount for amount in amounts if amount is not None]
    if not non_null_amounts:
        return None, None, None, 0
    stddev = statistics.stdev(non_null_amounts) if len(non_null_amounts) > 1 else None
    return (
        statistics.fmean(non_null_amounts),
        stddev,
        math.fsum(non_null_amounts),
        len(non_null_amounts),
    )


def test_sender_stats_handle_nulls_single_amounts_and_large_offsets(spark):
    amounts = {
        "alpha": [10.0, 20.0, 30.0],
        "Alpha": [None, 4.0],
        "none": [None, None],
        None: [7.0, 9.0],
        "big": [1e9 + 1, 1e9 + 2, 1e9 + 3],
        "endless": [math.inf, 1.0],
    }
    assert_same_rows(
        summaries.sender_stats(make_transactions_from_amounts(spark, amounts)),
        [
            ("alpha", 20.0, 10.0, 60.0, 3),
            ("Alpha", 4.0, None, 4.0, 1),
            ("none", None, None, None, 0),
            (None, 8.0, math.sqrt(2), 16.0, 2),
            ("big", 1e9 + 2, 1.0, 3e9 + 6, 3),
            ("endless", math.inf, math.nan, math.inf, 2),
        ],
    )


def test_offsetting_amounts_sum_to_exactly_zero(spark):
    assert (
        summaries.sender_stats(
            make_transactions_from_amounts(spark, {"a": [0.1, 0.2, -0.3]})
        )
        .first()
        .sum_amount
        == 0
    )


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from([None, "", "a"]),
            st.sampled_from("wxyz"),
            st.none() | st.integers(-50, 50),
        ),
        max_size=40,
    ),
    offset=st.sampled_from([0.0, 1e9]),
)
def test_merging_partial_summaries_in_stages_matches_full_aggregation(
    spark, rows, offset
):
    rows = [
        {
            "sender": sender,
            "path": path,
            "amount": None if amount is None else amount + offset,
        }
        for sender, path, amount in rows
    ]
    partials_df = summaries.summarise(make_transactions(spark, rows), [SENDER, "path"])
    first_stage_df = summaries.merge_summaries(partials_df.where("path < 'y'")).drop(
        "n_parts"
    )
    merged_df = summaries.merge_summaries(
        first_stage_df.unionByName(partials_df.where("path >= 'y'").drop("path"))
    )
    expected = [
        (
            sender,
            *compute_expected_summary(
                [row["amount"] for row in rows if row["sender"] == sender]
            ),
        )
        for sender in {row["sender"] for row in rows}
    ]
    assert_same_rows(merged_df.drop("n_parts"), expected)


def test_amount_outside_rolling_window_does_not_affect_stats(spark):
    bookings = [
        (utc(2024, 1, 1), 1e18),
        (utc(2024, 1, 30, 23, 59), 1.0),
        (utc(2024, 1, 31), 3.0),
    ]
    df = make_transactions(
        spark, [{"booked_at": time, "amount": amount} for time, amount in bookings]
    )
    stats_by_day = {
        row[1]: row[2:] for row in collect_rows(summaries.compute_rolling_summaries(df))
    }
    assert stats_by_day[date(2024, 1, 30)][3] == 2
    assert stats_by_day[date(2024, 1, 31)] == (2.0, math.sqrt(2), 4.0, 2)


def test_top_senders_tie_at_cent_precision_and_report_share_of_grand_total(spark):
    amounts = {None: [0.3], "b": [0.1, 0.2], "a": [0.295], "small": [0.1, math.nan]}
    assert_same_rows(
        summaries.top_senders(make_transactions_from_amounts(spark, amounts), limit=3),
        [(1, "a", 0.3, 1, 0.3), (2, "b", 0.3, 2, 0.6), (3, None, 0.3, 1, 0.9)],
    )


def test_top_senders_handle_decimal_overflow(spark):
    assert_same_rows(
        summaries.top_senders(
            make_transactions_from_amounts(spark, {"a": [1.0], "b": [1e300, 2.0]})
        ),
        [(1, "b", 1e300, 2, 1.0), (2, "a", 1.0, 1, 1.0)],
    )
