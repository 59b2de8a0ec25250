"""Deterministic random sampling of transactions, stratified by sender."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from ledgerflow.operators.skew import join_null_safe
from ledgerflow.schemas import SENDER

_SAMPLE_COLUMNS = (SENDER, "txn_id", "amount", "path")


def draw_audit_sample(
    transactions: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` rows per sender without replacement and add a sampling `weight`.

    Each row gets an exponentially distributed arrival time from a hash of its content and the seed,
    and the earliest rows are selected. The result is independent of row order and partitioning.

    Duplicate rows need independent times, so for c copies the first few order statistics are generated
    directly: the gap before the j-th is exponential with rate c - j + 1 (Renyi, 1953). Each distinct
    row therefore yields at most `sample_size` candidates, however many duplicates it has.
    """
    copies = col("copies")
    distinct_df = transactions.groupBy(*_SAMPLE_COLUMNS).agg(count("*").alias("copies"))
    # xxhash64 skips nulls, so include null flags to distinguish a null ID from a null amount.
    row_hash = xxhash64(
        lit(seed), *_SAMPLE_COLUMNS, *(isnull(name) for name in _SAMPLE_COLUMNS)
    )
    arrival_time = aggregate(
        sequence(lit(1), "copy"),
        lit(0.0),
        lambda acc, j: acc
        + _to_exponential_variate(xxhash64("content", j)) / (copies - j + 1),
    )
    candidates = (
        distinct_df.withColumn("content", row_hash)
        .withColumn("copy", explode(sequence(lit(1), least(copies, lit(sample_size)))))
        .select(*_SAMPLE_COLUMNS, arrival_time.alias("arrival"))
    )
    # Spark also applies this limit before the shuffle, so a skewed sender shuffles at most
    # `sample_size` rows per task.
    row_number = F.row_number().over(
        Window.partitionBy(SENDER).orderBy("arrival", *_SAMPLE_COLUMNS[1:])
    )
    sampled_df = candidates.withColumn("place", row_number).where(
        col("place") <= sample_size
    )

    sender_counts = transactions.groupBy(SENDER).agg(count("*").alias("sender_rows"))
    weight = col("sender_rows") / least("sender_rows", lit(sample_size))
    return join_null_safe(sampled_df, sender_counts, [SENDER]).select(
        *_SAMPLE_COLUMNS, "sender_rows", weight.alias("weight")
    )


def _to_exponential_variate(random_bits: Column) -> Column:
    uniform = (shiftrightunsigned(random_bits, 11) + 1) / 2.0**53
    return -log(uniform)
