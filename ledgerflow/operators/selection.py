"""Select files to ingest or process based on file listings and ledgers.

A listing has `path`, `length` and `modification_time` columns. Ledger entries have `ledger` ('sent',
'processed' or 'error') and `path`. Both are unbounded, so neither is broadcast without a size check.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from ledgerflow.functions import paths
from ledgerflow.functions.numbers import integer_divide
from ledgerflow.operators.ordering import with_preceding_sums

# Files larger than 1000 MiB are ingested in chunks. Also the default batch size for `plan_batches`.
SIZE_LIMIT_BYTES = 1000 * 2**20


def get_ledger_paths(entries: DataFrame, *ledgers: str) -> DataFrame:
    """Return the distinct paths in the given ledgers, deduplicating map-side before any join."""
    return entries.where(col("ledger").isin(*ledgers)).select("path").distinct()


def get_exclusion_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that exclude a landed file from reprocessing, including duplicates."""
    return entries.where(col("ledger").isin("processed", "error")).select(
        "path", "ledger"
    )


def filter_by_suffix(
    listing: DataFrame, suffixes: Sequence[str] = paths.ACCEPTED_SUFFIXES
) -> DataFrame:
    """Filter a listing to files with one of the given suffixes."""
    return listing.where(paths.has_suffix(col("path"), suffixes))


def choose_ingest_route(size_limit: int = SIZE_LIMIT_BYTES) -> Column:
    """Return 'chunk' for files strictly larger than `size_limit`, otherwise 'whole'."""
    return when(col("length") > size_limit, "chunk").otherwise("whole")


def unsent_files(
    inbox: DataFrame,
    entries: DataFrame,
    suffixes: Sequence[str] = paths.ACCEPTED_SUFFIXES,
) -> DataFrame:
    """Return inbox files that have an accepted suffix and are not in the sent ledger."""
    return filter_by_suffix(inbox, suffixes).join(
        get_ledger_paths(entries, "sent"), "path", "left_anti"
    )


def landed_files(listing: DataFrame) -> DataFrame:
    """Filter a store's listing to files in the landing folder."""
    return listing.where(paths.is_landed(col("path")))


def get_pending_files(listing: DataFrame, entries: DataFrame) -> DataFrame:
    """Return landed files that are in neither the processed nor the error ledger."""
    return landed_files(listing).join(
        get_ledger_paths(entries, "processed", "error"), "path", "left_anti"
    )


def with_ledger_flags(listing: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `is_processed` and `is_error` flags indicating which ledgers contain each file."""
    flags = (
        get_exclusion_entries(entries)
        .groupBy("path")
        .agg(
            F.max(col("ledger") == "processed").alias("is_processed"),
            F.max(col("ledger") == "error").alias("is_error"),
        )
    )
    return listing.join(flags, "path", "left").fillna(
        False, ["is_processed", "is_error"]
    )


def get_failed_files(listing: DataFrame, entries: DataFrame) -> DataFrame:
    """Return listed files that are in the error ledger but not the processed ledger."""
    flagged_df = with_ledger_flags(listing, entries)
    return flagged_df.where(col("is_error") & ~col("is_processed")).select(
        *listing.columns
    )


def file_counts(listing: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row of landed file counts by state. A file in both ledgers counts as processed."""
    is_processed = col("is_processed")
    is_error = col("is_error")
    is_pending = ~is_processed & ~is_error
    return with_ledger_flags(landed_files(listing), entries).agg(
        count("*").alias("n_landed"),
        count_if(is_processed).alias("n_processed"),
        count_if(is_error & ~is_processed).alias("n_error"),
        count_if(is_pending).alias("n_pending"),
        coalesce(F.sum(when(is_pending, col("length"))), lit(0)).alias("pending_bytes"),
    )


def get_next_landing_number(listing: DataFrame) -> int:
    """Return the highest landing number in the listing plus one, or 0 if there is none.

    Using the file count instead could reuse a name after a deletion and overwrite an existing file.
    """
    max_number = listing.agg(F.max(paths.parse_landing_number(col("path")))).first()[0]
    return 0 if max_number is None else max_number + 1


def assign_landing_names(files: DataFrame, first_number: int) -> DataFrame:
    """Assign each `path` a `landing_path`, numbered consecutively in path order."""
    numbered_df = with_preceding_sums(
        files.select("path"), ["path"], files_before=lit(1)
    )
    landing_path = paths.landing_path(col("files_before") + first_number)
    return numbered_df.select("path", landing_path.alias("landing_path"))


def plan_batches(files: DataFrame, batch_bytes: int = SIZE_LIMIT_BYTES) -> DataFrame:
    """Assign files, oldest first, to batches of about `batch_bytes` without splitting any file."""
    offsets = with_preceding_sums(
        files, ["modification_time", "path"], bytes_before=col("length")
    )
    batch_no = integer_divide(col("bytes_before"), batch_bytes)
    return offsets.select("path", "length", "bytes_before", batch_no.alias("batch_no"))
