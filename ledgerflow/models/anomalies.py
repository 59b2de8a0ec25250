"""Score transactions for anomalies against their sender's profile of amounts, receivers and hours of day.

All three scores are on a negative log-probability scale, so they can be summed. Zero means not
anomalous. Missing values and senders without history also score zero, as there is no evidence to use.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

from ledgerflow.functions.numbers import finite_or_null
from ledgerflow.functions.times import utc_hour
from ledgerflow.locations import PathLike
from ledgerflow.operators.skew import join_null_safe
from ledgerflow.schemas import SENDER, build_schema
from ledgerflow.session import run_concurrently
from ledgerflow.sinks.batch_tables import BatchTables, Table

SCORE_COLUMNS = ("amount_score", "receiver_score", "timing_score")

_RECEIVER = "account_receiver_name"
_HOURS_PER_DAY = 24

# Each sender's log-amount variance is shrunk towards this prior, weighted as a pseudo-count of payments.
_TYPICAL_VARIANCE, _TYPICAL_WEIGHT = 1.0, 3.0

_SENDERS_TABLE = Table(
    "senders",
    build_schema(
        account_sender_name=StringType(),
        n_amounts=LongType(),
        n_negative=LongType(),
        size_mean=DoubleType(),
        size_variance=DoubleType(),
        n_receivers=LongType(),
        n_times=LongType(),
        hour_counts=ArrayType(LongType()),
    ),
)
_PAIRS_TABLE = Table(
    "pairs",
    build_schema(
        account_sender_name=StringType(),
        account_receiver_name=StringType(),
        n_pair=LongType(),
    ),
)


class SenderProfiles:
    """Baseline sender statistics, stored in one directory with a row per sender and sender-receiver pair."""

    def __init__(self, spark: SparkSession, model_dir: PathLike):
        self._tables = BatchTables(spark, model_dir)

    def learn(self, transactions: DataFrame) -> None:
        """Fit the profiles on all of `transactions`, overwriting any existing profiles."""
        hour_counts = array(
            *(count_if(col("_hour") == hour) for hour in range(_HOURS_PER_DAY))
        )
        sender_stats = (
            _with_features(transactions)
            .groupBy(SENDER)
            .agg(
                count("_size").alias("n_amounts"),
                count(when(col("amount") < 0, col("_size"))).alias("n_negative"),
                avg("_size").alias("size_mean"),
                var_pop("_size").alias("size_variance"),
                count(_RECEIVER).alias("n_receivers"),
                count("_hour").alias("n_times"),
                hour_counts.alias("hour_counts"),
            )
        )
        with_receiver_df = transactions.dropna(subset=_RECEIVER)
        pair_counts = with_receiver_df.groupBy(SENDER, _RECEIVER).agg(
            count("*").alias("n_pair")
        )
        with self._tables.batch() as batch:
            run_concurrently(
                self._tables.spark,
                lambda: batch.replace(_SENDERS_TABLE, sender_stats),
                lambda: batch.replace(_PAIRS_TABLE, pair_counts),
            )

    def score(self, transactions: DataFrame, were_learned: bool = False) -> DataFrame:
        """Add `SCORE_COLUMNS` and their sum, `anomaly_score`.

        Set `were_learned` when scoring training rows, to exclude each row from its own baseline
        (leave-one-out). Spark broadcasts the profile tables only if their files are small, and otherwise
        splits the skewed partitions of hot senders.
        """
        self_count = int(were_learned)
        # Join the wide sender profile last, to avoid shuffling a copy of it with every transaction.
        enriched_df = join_null_safe(
            transactions, self._tables.read(_PAIRS_TABLE), [SENDER, _RECEIVER], "left"
        )
        enriched_df = _with_features(
            join_null_safe(
                enriched_df, self._tables.read(_SENDERS_TABLE), [SENDER], "left"
            )
        )
        raw_scores = (
            _amount_anomaly_score(self_count),
            _receiver_anomaly_score(self_count),
            _timing_anomaly_score(self_count),
        )
        scores = {
            name: greatest(value, lit(0.0))
            for name, value in zip(SCORE_COLUMNS, raw_scores)
        }
        scored_df = enriched_df.withColumns(scores).select(
            *transactions.columns, *SCORE_COLUMNS
        )
        return scored_df.withColumn("anomaly_score", sum(map(col, SCORE_COLUMNS)))


def _with_features(transactions: DataFrame) -> DataFrame:
    """Add the UTC booking hour and the absolute amount, log-scaled because amounts vary multiplicatively."""
    log_amount = log1p(F.abs(finite_or_null(col("amount"))))
    return transactions.withColumns(
        {"_size": log_amount, "_hour": utc_hour("booked_at")}
    )


def _amount_anomaly_score(self_count: int) -> Column:
    """Score the log amount's deviation from the sender's other payments, plus the rarity of its sign.

    Log amounts are modelled with a Student's t-distribution with four degrees of freedom, so that a
    single outlier cannot dominate the score.
    """
    log_amount = col("_size")
    n = col("n_amounts")
    mean = col("size_mean")
    n_others = n - self_count
    residual = log_amount - (n * mean - self_count * log_amount) / n_others
    sum_of_squares = (
        n * col("size_variance") - self_count * (log_amount - mean) * residual
    )
    variance = (sum_of_squares + _TYPICAL_WEIGHT * _TYPICAL_VARIANCE) / (
        n_others - 1 + _TYPICAL_WEIGHT
    )
    magnitude_score = 2.5 * log1p(residual**2 / (4 * variance))
    n_same_sign = when(col("amount") < 0, col("n_negative")).otherwise(
        n - col("n_negative")
    )
    sign_score = -log((n_same_sign - self_count + 1) / (n_others + 1))
    return when(n_others > 0, magnitude_score + sign_score)


def _receiver_anomaly_score(self_count: int) -> Column:
    """Score the novelty of the receiver. A first payment scores higher the longer the sender's history.

    Each further payment to that receiver lowers the score, however small the receiver's overall share.
    """
    n_payments = greatest(col("n_pair") - self_count + 1, lit(1))
    score = log((col("n_receivers") - self_count + 1) / n_payments) / n_payments
    return when(col(_RECEIVER).isNotNull(), score)


def _timing_anomaly_score(self_count: int) -> Column:
    """Score how rarely the sender pays in the three hours around the booking, against a uniform baseline."""
    hours = (pmod(col("_hour") + offset, _HOURS_PER_DAY) for offset in (-1, 0, 1))
    observed = sum(col("hour_counts")[hour] for hour in hours) - self_count
    expected = (col("n_times") - self_count) * 3 / _HOURS_PER_DAY
    return log(try_divide(expected + 1, observed + 1))
