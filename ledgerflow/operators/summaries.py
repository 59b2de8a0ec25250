"""Per-sender amount statistics (mean, sample standard deviation, sum and count) and related reports."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    grouping,
    lit,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)
from pyspark.sql.types import DoubleType

from ledgerflow.functions.numbers import is_finite, snap_to_zero
from ledgerflow.functions.times import utc_date
from ledgerflow.schemas import MEASURES, SENDER
from ledgerflow.session import materialise_checkpoint

# Amounts below this magnitude are summed exactly, to the cent. 10^14 of them fit without overflow.
_EXACT_BELOW = 1e22


def build_summary_aggregates(amount: Column | str = "amount") -> list[Column]:
    """Build the four summary aggregates. They combine map-side, so skewed senders are not a bottleneck."""
    return [
        avg(amount).alias("mean_amount"),
        stddev_samp(amount).alias("std_amount"),
        F.sum(amount).alias("sum_amount"),
        count(amount).alias("count_amount"),
    ]


def summarise(transactions: DataFrame, keys: Sequence[str] = (SENDER,)) -> DataFrame:
    """Compute summary statistics per group, keeping full precision for storage and later merges."""
    return transactions.groupBy(*keys).agg(*build_summary_aggregates())


def for_report(rows: DataFrame) -> DataFrame:
    """Replace near-zero floating-point rounding errors with zero in every double column."""
    double_columns = (
        field.name for field in rows.schema if field.dataType == DoubleType()
    )
    return rows.withColumns({name: snap_to_zero(col(name)) for name in double_columns})


def sender_stats(transactions: DataFrame) -> DataFrame:
    """Compute summary statistics per sender. Names are matched exactly, and nulls form their own group."""
    return for_report(summarise(transactions))


def merge_summaries(summaries: DataFrame, keys: Sequence[str] = (SENDER,)) -> DataFrame:
    """Merge partial summaries into one overall summary per group; `n_parts` is the number merged.

    Squared deviations are merged around the combined mean (Chan, Golub and LeVeque, 1983), because a
    naive sum of squares loses precision on large amounts with low variance. The window that computes
    this mean is safe from skew: summaries with equal counts are first pooled map-side, and N amounts
    can be split into at most sqrt(2N) distinct counts.
    """
    moments = col("part")
    amount_count = col("size")
    moments_df = summaries.select(
        *keys, _moments_from_measures().alias("part")
    ).withColumn("size", moments["n"])
    pooled_count = F.sum(moments["n"])
    pooled_moments = struct(
        pooled_count.alias("n"),
        F.sum(moments["total"]).alias("total"),
        (
            F.sum(moments["squares"])
            + pooled_count * var_pop(moments["total"] / amount_count)
        ).alias("squares"),
    )
    pooled_df = moments_df.groupBy(*keys, amount_count).agg(
        pooled_moments.alias("part"), count("*").alias("n_parts")
    )

    group_window = Window.partitionBy(*keys)
    with_mean_df = pooled_df.withColumn(
        "centre",
        F.sum("part.total").over(group_window) / F.sum("part.n").over(group_window),
    )
    merged_df = with_mean_df.groupBy(*keys).agg(
        coalesce(F.sum("part.n"), lit(0)).alias("n"),
        F.sum("part.total").alias("total"),
        F.sum(_sum_squared_deviations(moments, col("centre"))).alias("squares"),
        F.sum("n_parts").alias("n_parts"),
    )
    return merged_df.select(*keys, *_measures_from_moments(), "n_parts")


def compute_rolling_summaries(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Summarise finite amounts over the trailing `days` for each sender and booking day.

    The window runs over daily summaries, so even a skewed sender has at most one row per day.
    """
    valid_df = transactions.where(is_finite("amount") & col("booked_at").isNotNull())
    daily_df = summarise(
        valid_df.withColumn("booked_day", utc_date("booked_at")), [SENDER, "booked_day"]
    )
    trailing_window = (
        Window.partitionBy(SENDER)
        .orderBy(unix_date("booked_day"))
        .rangeBetween(1 - days, 0)
    )

    def sum_over_days(term: Callable[[Column], Column]) -> Column:
        return aggregate("parts", lit(0.0), lambda acc, moments: acc + term(moments))

    return (
        daily_df.select(
            SENDER,
            "booked_day",
            collect_list(_moments_from_measures()).over(trailing_window).alias("parts"),
        )
        .withColumn("n", sum_over_days(lambda moments: moments["n"]).cast("long"))
        .withColumn("total", sum_over_days(lambda moments: moments["total"]))
        .withColumn("centre", col("total") / col("n"))
        .withColumn(
            "squares",
            sum_over_days(
                lambda moments: _sum_squared_deviations(moments, col("centre"))
            ),
        )
        .select(SENDER, "booked_day", *_measures_from_moments())
        .transform(for_report)
    )


def country_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up statistics by country and sender, by country, and overall; `grain` identifies the level."""
    keys = ["sender_country", SENDER]
    # A rollup of empty input has no grand total, so add an all-null row that does not affect the measures.
    padded_df = transactions.select(
        *keys, "amount", lit(True).alias("is_real")
    ).unionByName(
        transactions.sparkSession.range(1, numPartitions=1).drop("id"),
        allowMissingColumns=True,
    )
    grain = when(grouping(keys[0]) == 1, "total").when(grouping(SENDER) == 1, "country")
    return (
        padded_df.rollup(*keys)
        .agg(
            grain.otherwise("sender").alias("grain"),
            F.max("is_real").alias("is_real"),
            *build_summary_aggregates()
        )
        .where(col("is_real") | (col("grain") == "total"))
        .select("grain", *keys, *MEASURES.names)
        .transform(for_report)
    )


def compare_with_previous(
    previous_summaries: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compare each sender's count and mean between previous summaries and new transactions."""
    old_df = previous_summaries.select(
        SENDER, lit(True).alias("is_old"), _moments_from_measures().alias("part")
    )
    new_df = transactions.select(SENDER, lit(False).alias("is_old"), "amount")
    presence = (
        when(F.min("is_old"), "old_only")
        .when(F.max("is_old"), "both")
        .otherwise("new_only")
    )
    comparison_df = (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy(SENDER)
        .agg(
            presence.alias("presence"),
            coalesce(F.sum("part.n"), lit(0)).alias("old_count"),
            (F.sum("part.total") / F.sum("part.n")).alias("old_mean"),
            count("amount").alias("new_count"),
            avg("amount").alias("new_mean"),
        )
    )
    return for_report(comparison_df).withColumn(
        "mean_ratio", try_divide("new_mean", "old_mean")
    )


def top_senders(transactions: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top senders by total amount, with their cumulative share of the grand total.

    Amounts are summed as decimals, to the cent, so ties and ranks do not depend on row order.
    """
    amount = col("amount")
    is_exact = F.abs(amount) < _EXACT_BELOW
    totals = (
        transactions.where(is_finite(amount))
        .groupBy(SENDER)
        .agg(
            F.sum(when(is_exact, amount).otherwise(0).cast("decimal(38,2)")).alias(
                "exact"
            ),
            F.sum(when(is_exact, 0).otherwise(amount)).alias("beyond"),
            count("*").alias("count_amount"),
        )
    )
    totals = materialise_checkpoint(
        totals.withColumn("sum_amount", col("exact") + col("beyond"))
    )
    grand_total = totals.agg(F.sum("exact") + F.sum("beyond")).scalar()

    sort_order = [desc("sum_amount"), desc("exact"), asc_nulls_last(SENDER)]
    # This unpartitioned window only processes the `limit` rows selected by a distributed top-k.
    running_window = Window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_total = F.sum("exact").over(running_window) + F.sum("beyond").over(
        running_window
    )
    return (
        totals.orderBy(*sort_order)
        .limit(limit)
        .select(
            row_number().over(running_window).alias("sender_rank"),
            SENDER,
            "sum_amount",
            "count_amount",
            try_divide(running_total, grand_total).alias("cumulative_share"),
        )
    )


def _moments_from_measures() -> Column:
    """Build a struct of a summary's count, sum and sum of squared deviations; null if it has no amounts."""
    n = col("count_amount")
    total = col("sum_amount")
    stddev = coalesce("std_amount", lit(0.0))
    squared_deviations = stddev * stddev * (n - 1)
    moments = struct(
        n.alias("n"), total.alias("total"), squared_deviations.alias("squares")
    )
    return when((n > 0) & total.isNotNull(), moments)


def _sum_squared_deviations(moments: Column, combined_mean: Column) -> Column:
    delta = moments["total"] / moments["n"] - combined_mean
    return moments["squares"] + moments["n"] * delta * delta


def _measures_from_moments() -> list[Column]:
    n = col("n")
    return [
        try_divide("total", n).alias("mean_amount"),
        when(n > 1, sqrt(col("squares") / (n - 1))).alias("std_amount"),
        col("total").alias("sum_amount"),
        n.alias("count_amount"),
    ]
