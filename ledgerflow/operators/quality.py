"""Data quality metrics for decoded transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, TimestampType

from ledgerflow.functions.numbers import finite_or_null
from ledgerflow.functions.times import SECONDS_PER_DAY, seconds_between, utc_date
from ledgerflow.schemas import TRANSACTION, TRANSACTION_COLUMNS


def column_profile(transactions: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, top value frequency and maximum length.

    All columns share one scan and one aggregation by value.
    """
    cells = transactions.select(
        posexplode(array(*map(_to_typed_value, TRANSACTION))).alias("place", "cell")
    )
    value_counts = cells.groupBy(
        "place", "cell.text", "cell.integer", "cell.number"
    ).count()
    # Add a zero-count null row per column so that every column is profiled even for empty input.
    placeholders = transactions.sparkSession.range(
        len(TRANSACTION), numPartitions=1
    ).select(col("id").cast("int").alias("place"), lit(0).alias("count"))
    is_null = isnull("text") & isnull("integer") & isnull("number")
    profile = (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            lit(list(TRANSACTION_COLUMNS))[col("place")].alias("column_name"),
            F.sum("count").alias("n_rows"),
            F.sum(when(is_null, col("count"))).alias("n_null"),
            count_if(~is_null).alias("n_distinct"),
            F.max(when(is_null, 0).otherwise(col("count"))).alias("top_count"),
            F.max(length("text")).alias("max_chars"),
        )
    )
    return profile.drop("place")


def late_arrivals(
    transactions: DataFrame, late_after_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Count rows per landing day that landed before booking or over `late_after_seconds` after it."""
    delay = seconds_between("booked_at", "landed_at")
    is_late = delay > late_after_seconds
    late_amount = F.sum(when(is_late, finite_or_null(col("amount"))))
    return transactions.groupBy(utc_date("landed_at").alias("landing_day")).agg(
        count("*").alias("n_rows"),
        count_if(delay.isNull()).alias("n_no_time"),
        count_if(delay < 0).alias("n_early"),
        count_if(is_late).alias("n_late"),
        coalesce(late_amount, lit(0.0)).alias("late_amount"),
        F.max(delay).alias("max_delay_s"),
    )


def _to_typed_value(field: StructField) -> Column:
    """Wrap a column in a struct with one field per type, to compare numbers without casting to string."""
    field_types = {"text": "string", "integer": "long", "number": "double"}
    target_field = {StringType(): "text", DoubleType(): "number"}.get(
        field.dataType, "integer"
    )
    value = (
        unix_micros(field.name)
        if field.dataType == TimestampType()
        else col(field.name)
    )
    return struct(
        *(
            (value if name == target_field else lit(None).cast(type_name)).alias(name)
            for name, type_name in field_types.items()
        )
    )
