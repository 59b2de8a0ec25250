"""Z-score outlier detection and sigma clipping of transaction amounts per sender."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    size,
    sqrt,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)

from ledgerflow.functions.numbers import is_finite
from ledgerflow.operators.skew import (
    MAX_GROUP_ROWS,
    join_null_safe,
    broadcast_if_small,
    split_skewed_groups,
)
from ledgerflow.operators.summaries import for_report, merge_summaries
from ledgerflow.schemas import SENDER
from ledgerflow.session import materialise_parquet

Z_SCORE_THRESHOLD = 3.0


def amount_outliers(
    transactions: DataFrame, z_threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Find transactions over `z_threshold` standard deviations from their sender's mean finite amount."""
    sender_stats = (
        transactions.where(is_finite("amount"))
        .groupBy(SENDER)
        .agg(*_amount_aggregates())
    )
    # Most senders have no outliers, so filter them out before joining back to the transactions.
    baselines = sender_stats.where(_has_outlier(z_threshold)).select(
        SENDER, "mean_amount", "std_amount"
    )
    return find_baseline_outliers(
        transactions, broadcast_if_small(baselines), z_threshold
    )


def compute_baselines(
    summaries: DataFrame, min_count: int = 10, min_std: float = 0.001
) -> DataFrame:
    """Return each sender's mean and standard deviation from past summaries, if usable for z-scores."""
    is_usable = (
        (col("count_amount") >= min_count)
        & (col("std_amount") > min_std)
        & is_finite("mean_amount")
        & is_finite("std_amount")
    )
    return (
        merge_summaries(summaries)
        .where(is_usable)
        .select(SENDER, "mean_amount", "std_amount")
    )


def find_baseline_outliers(
    transactions: DataFrame,
    baselines: DataFrame,
    z_threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Find transactions whose absolute `z_score` against the sender's baseline exceeds `z_threshold`.

    Non-finite amounts are ignored.
    """
    joined = join_null_safe(
        transactions.where(is_finite("amount")), baselines, [SENDER]
    )
    z_score = try_divide(col("amount") - col("mean_amount"), "std_amount").alias(
        "z_score"
    )
    scored = joined.select("txn_id", SENDER, "amount", "path", z_score)
    return scored.where(F.abs("z_score") > z_threshold)


def compute_sigma_clipped_stats(
    transactions: DataFrame,
    z_threshold: float = Z_SCORE_THRESHOLD,
    max_iterations: int = 10,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute each sender's mean and standard deviation after iteratively dropping outliers.

    Senders with at most `max_group_rows` rows are shuffled once and run all iterations in a single
    expression. Larger senders are never collected into arrays: each iteration aggregates their rows
    and joins the updated bounds back.
    """
    amounts = transactions.where(is_finite("amount")).select(SENDER, "amount")
    small_groups, skewed_groups = split_skewed_groups(amounts, [SENDER], max_group_rows)
    clipped = _clip_as_arrays(small_groups, z_threshold, max_iterations)
    if skewed_groups is not None:
        clipped = clipped.unionByName(
            _clip_by_aggregation(
                materialise_parquet(skewed_groups), z_threshold, max_iterations
            )
        )
    n_dropped = (col("n_all") - col("n_kept")).alias("n_dropped")
    return for_report(
        clipped.select(
            SENDER, "n_kept", n_dropped, "mean_amount", "std_amount", "n_rounds"
        )
    )


def _clip_as_arrays(
    amounts: DataFrame, z_threshold: float, max_iterations: int
) -> DataFrame:
    def clip_once(state: Column, iteration: Column) -> Column:
        low, high = _clipping_bounds(
            state["mean_amount"], state["std_amount"], z_threshold
        )
        within_bounds = F.filter(
            state["kept"], lambda amount: (amount >= low) & (amount <= high)
        )
        clipped = _let(
            within_bounds,
            lambda inliers: when(
                size(inliers) < state["n_kept"], _array_stats(inliers, iteration)
            ),
        )
        is_unconverged = (state["n_rounds"] == iteration - 1) & is_finite(high - low)
        return coalesce(when(is_unconverged, clipped), state)

    iterations = lit(list(range(1, max_iterations + 1))).cast("array<int>")
    final_state = aggregate(iterations, _array_stats(col("amounts"), lit(0)), clip_once)
    sender_amounts = amounts.groupBy(SENDER).agg(
        count("*").alias("n_all"), collect_list("amount").alias("amounts")
    )
    return sender_amounts.select(SENDER, "n_all", inline(array(final_state))).drop(
        "kept"
    )


def _array_stats(amounts: Column, n_iterations: Column) -> Column:
    """Build a struct holding an array of amounts and its summary statistics.

    The mean is computed relative to the first element, so it is exact when all amounts are equal.
    """

    def sum_by(term: Callable[[Column], Column]) -> Column:
        return aggregate(amounts, lit(0.0), lambda acc, amount: acc + term(amount))

    def build_stats(mean: Column) -> Column:
        sum_of_squares = sum_by(lambda amount: (amount - mean) * (amount - mean))
        return struct(
            amounts.alias("kept"),
            size(amounts).cast("long").alias("n_kept"),
            mean.alias("mean_amount"),
            sqrt(try_divide(sum_of_squares, size(amounts) - 1)).alias("std_amount"),
            n_iterations.alias("n_rounds"),
        )

    return _let(
        amounts[0] + sum_by(lambda amount: amount - amounts[0]) / size(amounts),
        build_stats,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often `body` references it."""
    return transform(array(value), body)[0]


def _clip_by_aggregation(
    amounts: DataFrame, z_threshold: float, max_iterations: int
) -> DataFrame:
    """Sigma-clip amounts with one aggregation per iteration.

    Inliers always form an interval, so each sender's minimum and maximum are enough to identify them.
    """
    sender_stats = amounts.groupBy(SENDER).agg(
        count("*").alias("n_all"), *_amount_aggregates(), lit(0).alias("n_rounds")
    )
    low, high = _clipping_bounds(col("mean_amount"), col("std_amount"), z_threshold)
    is_inlier = col("amount").between(greatest(low, "least"), least(high, "greatest"))
    for iteration in range(1, max_iterations + 1):
        sender_stats = materialise_parquet(sender_stats)
        unconverged = sender_stats.where(_has_outlier(z_threshold))
        if unconverged.isEmpty():
            break
        inliers = join_null_safe(amounts, unconverged, [SENDER]).where(is_inlier)
        clipped = inliers.groupBy(SENDER, "n_all").agg(
            *_amount_aggregates(), lit(iteration).alias("n_rounds")
        )
        sender_stats = sender_stats.where(~_has_outlier(z_threshold)).unionByName(
            clipped
        )
    return sender_stats.drop("least", "greatest")


def _amount_aggregates() -> list[Column]:
    return [
        count("*").alias("n_kept"),
        avg("amount").alias("mean_amount"),
        stddev_samp("amount").alias("std_amount"),
        F.min("amount").alias("least"),
        F.max("amount").alias("greatest"),
    ]


def _clipping_bounds(
    mean: Column, std: Column, z_threshold: float
) -> tuple[Column, Column]:
    return mean - z_threshold * std, mean + z_threshold * std


def _has_outlier(z_threshold: float) -> Column:
    """Check whether a sender's min or max from `_amount_aggregates` is outside its clipping bounds.

    Always false when all of the sender's amounts are equal.
    """
    min_amount = col("least")
    max_amount = col("greatest")
    low, high = _clipping_bounds(col("mean_amount"), col("std_amount"), z_threshold)
    return (
        (min_amount < max_amount)
        & is_finite(high - low)
        & ((min_amount < low) | (max_amount > high))
    )
