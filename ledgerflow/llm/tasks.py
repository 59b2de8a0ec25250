"""Apply Python functions to Arrow batches, converting only a few rows to Python objects at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

ROW_BATCH_SIZE = 512


def map_columns(func: Callable, return_type: str, *columns: Column | str) -> Column:
    """Apply `func` row by row to the values of `columns`, using an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = (func(*row) for row in _iter_rows(arrays))
        chunks = [
            pa.array(batch, arrow_type)
            for batch in iter_batches(results, ROW_BATCH_SIZE)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(process_batch, spark_type)(*columns)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Pass each partition's rows to `func` as tuples, in order, and return the rows it yields."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(
            chain.from_iterable(_iter_rows(batch.columns) for batch in batches)
        )
        for rows in iter_batches(results, ROW_BATCH_SIZE):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def iter_batches(items: Iterable, batch_size: int) -> Iterator[list]:
    """Yield lists of `batch_size` items. The last batch may be smaller."""
    items = iter(items)
    while batch := list(islice(items, batch_size)):
        yield batch


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def ngram_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of every n-gram, built from shorter n-grams in log(n) passes."""
    hashes = symbols.astype(np.uint64)
    current_length = 1
    while current_length < n:
        step = min(current_length, n - current_length)
        combined = hashes[:-step] * np.uint64(
            xxhash.xxh3_64_intdigest(b"", current_length) | 1
        )
        combined += hashes[step:]
        hashes = combined
        current_length = current_length + step
    return splitmix64(hashes)


def _iter_rows(arrays: Sequence[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(arrays[0]), ROW_BATCH_SIZE):
        yield from zip(
            *(array.slice(start, ROW_BATCH_SIZE).to_pylist() for array in arrays)
        )
