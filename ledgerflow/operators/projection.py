"""A projection whose expressions are evaluated once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but prevent the optimizer from inlining their expressions.

    Inlining would, for example, re-split a record for every field a filter references. A single-row
    generator acts as an optimization barrier without breaking whole-stage code generation.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))
