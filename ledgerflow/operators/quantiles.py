"""Exact and approximate quantiles of each sender's finite amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, percentile_approx, when

from ledgerflow.functions.numbers import is_finite
from ledgerflow.operators.ordering import get_values_at_ranks
from ledgerflow.operators.skew import MAX_GROUP_ROWS
from ledgerflow.operators.summaries import for_report
from ledgerflow.schemas import SENDER

QUARTILES = {
    "min_amount": 0.0,
    "q1_amount": 0.25,
    "median_amount": 0.5,
    "q3_amount": 0.75,
    "max_amount": 1.0,
}
TAIL_QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}


def compute_amount_quartiles(
    transactions: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute exact, linearly interpolated quartiles per sender, for groups of any size.

    Spark's `percentile` would hold all of a sender's distinct amounts in one task's memory.
    """
    positions = {
        name: quantile * (col("group_rows") - 1) for name, quantile in QUARTILES.items()
    }
    ranks = {f"below_{name}": floor(position) for name, position in positions.items()}
    ranks |= {f"above_{name}": ceil(position) for name, position in positions.items()}
    finite_amounts = transactions.where(is_finite("amount"))
    rank_values = get_values_at_ranks(
        finite_amounts, [SENDER], "amount", ranks, max_group_rows
    )
    quartiles = (
        _interpolate(col(f"below_{name}"), col(f"above_{name}"), position % 1).alias(
            name
        )
        for name, position in positions.items()
    )
    count = col("group_rows").alias("count_amount")
    return for_report(rank_values.select(SENDER, count, *quartiles))


def estimate_amount_quantiles(
    transactions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each sender's median and tail quantiles with mergeable sketches, in one pass and one shuffle."""
    estimates = percentile_approx(
        "amount", list(TAIL_QUANTILES.values()), round(1 / rank_error)
    )
    sender_estimates = (
        transactions.where(is_finite("amount"))
        .groupBy(SENDER)
        .agg(F.count("*").alias("count_amount"), estimates.alias("estimates"))
    )
    quantile_cols = (
        col("estimates")[index].alias(name) for index, name in enumerate(TAIL_QUANTILES)
    )
    return sender_estimates.select(SENDER, "count_amount", *quantile_cols)


def _interpolate(low: Column, high: Column, fraction: Column) -> Column:
    return when(low == high, low).otherwise(low * (1 - fraction) + high * fraction)
