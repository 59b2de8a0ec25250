"""Array expressions that scale near-linearly with document length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once; inside a lambda it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(combine: Callable[[Column, Column], Column], values: Column) -> Column:
    """Compute an inclusive prefix scan in log n passes, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(acc, i - stride), x)
            ),
        )

    def run_scan(initial: Column) -> Column:
        last_step = floor(log2(greatest(size(initial), lit(1))))
        return aggregate(sequence(lit(0), last_step), initial, scan_step)

    return let(values, run_scan)
