"""Column expressions for amounts and counters."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

# Amounts that cancel out leave floating-point error; values within this tolerance are reported as zero.
ZERO_TOLERANCE = 1e-6


def is_finite(value: Column | str) -> Column:
    """Check for a finite value: false for infinities and NaN (which Spark orders highest), null for null."""
    return F.abs(value) <= sys.float_info.max


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(value), value)


def snap_to_zero(value: Column) -> Column:
    """Replace values within `ZERO_TOLERANCE` of zero with exactly zero."""
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division that, unlike `/`, is exact over the full 64-bit range."""
    return call_function("div", dividend.cast("long"), lit(divisor))
