"""Reconciliation checks across file listings, ledgers and the activity log."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    left,
    length,
    lit,
    when,
)

from ledgerflow.functions import paths
from ledgerflow.operators.ordering import with_preceding_maxima
from ledgerflow.operators.selection import get_exclusion_entries, get_ledger_paths

_PARTIAL_SUFFIX = ".part"


def reconcile(objects: DataFrame, entries: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return discrepancies between the object store, ledgers and log, one per `path` and `finding`.

    Unioning the three sources and aggregating by path takes one shuffle; joins would take several.
    """
    ledger = col("ledger")
    combined = _union_by_name(
        objects.select("path", "modification_time"),
        get_exclusion_entries(entries),
        outcomes.select("path", "ts"),
    )
    path_stats = combined.groupBy("path").agg(
        count_if(ledger == "processed").alias("n_processed"),
        count_if(ledger == "error").alias("n_error"),
        F.max("modification_time").alias("modified"),
        F.max("ts").alias("last_logged"),
    )
    is_recorded = col("n_processed") + col("n_error") > 0
    checks = {
        "both_ledgers": least("n_processed", "n_error") > 0,
        "repeated_entry": greatest("n_processed", "n_error") > 1,
        "missing_object": is_recorded & isnull("modified"),
        "not_logged": is_recorded & isnull("last_logged"),
        "not_recorded": ~is_recorded & isnotnull("last_logged"),
        "changed_later": col("modified") > col("last_logged"),
    }
    findings = array(*(when(condition, name) for name, condition in checks.items()))
    return path_stats.select("path", explode(findings).alias("finding")).dropna()


def landing_number_gaps(objects: DataFrame, entries: DataFrame) -> DataFrame:
    """Find gaps below the highest listed landing number, counting the ledger-recorded numbers in each.

    Gaps are derived from the previous listed number, so a gap of 10^17 costs no more than a gap of 1.
    """
    known_paths = _union_by_name(
        objects.select("path", lit(True).alias("is_listed")),
        get_exclusion_entries(entries).select("path", lit(False).alias("is_listed")),
    )
    numbers = (
        known_paths.groupBy(paths.parse_landing_number(col("path")).alias("number"))
        .agg(F.max("is_listed").alias("is_listed"))
        .dropna()
    )
    listed_number = when(col("is_listed"), col("number"))
    candidate_gaps = (
        with_preceding_maxima(numbers, ["number"], listed_before=listed_number)
        .groupBy(coalesce(col("listed_before") + 1, lit(0)).alias("gap_start"))
        .agg(
            (F.max(listed_number) - 1).alias("gap_end"),
            count_if(~col("is_listed")).alias("n_recorded"),
        )
    )
    n_missing = col("gap_end") - col("gap_start") + 1
    gaps = candidate_gaps.where(n_missing > 0)
    return gaps.select(
        "gap_start", "gap_end", n_missing.alias("n_missing"), "n_recorded"
    )


def resent_partial_files(inbox: DataFrame, entries: DataFrame) -> DataFrame:
    """Find sent partial uploads whose completed file was also sent or is pending."""
    path = col("path")
    is_partial = path.endswith(f".csv{_PARTIAL_SUFFIX}")
    full_path = when(
        is_partial, left(path, length(path) - len(_PARTIAL_SUFFIX))
    ).otherwise(path)
    combined = _union_by_name(
        entries.where(col("ledger") == "sent"), inbox.select("path")
    )
    is_sent = col("ledger").isNotNull()
    uploads = combined.where(is_partial | path.endswith(".csv")).groupBy(
        full_path.alias("full_path")
    )
    finding = when(F.max(~is_partial & is_sent), "sent_twice").when(
        F.max(~is_partial), "will_resend"
    )
    return (
        uploads.agg(when(F.max(is_partial & is_sent), finding).alias("finding"))
        .dropna()
        .select(concat("full_path", lit(_PARTIAL_SUFFIX)).alias("partial_path"), "*")
    )


def compute_folder_usage(inbox: DataFrame, entries: DataFrame) -> DataFrame:
    """Return total and unsent file counts and bytes per inbox folder, including subfolders."""
    sent = get_ledger_paths(entries, "sent").withColumn("is_sent", lit(True))
    is_unsent = paths.has_suffix(col("path")) & col("is_sent").isNull()
    # Pre-aggregate by parent folder so that the ancestor explode runs per folder, not per file.
    folder_totals = (
        inbox.join(sent, "path", "left")
        .groupBy(paths.parent_folder(col("path")).alias("folder"))
        .agg(
            count("*").alias("n_files"),
            F.sum("length").alias("total_bytes"),
            count_if(is_unsent).alias("n_unsent"),
            F.sum(when(is_unsent, col("length")).otherwise(0)).alias("unsent_bytes"),
        )
    )
    ancestors = folder_totals.withColumn(
        "folder", explode(paths.ancestor_folders(col("folder")))
    )
    return ancestors.groupBy("folder").agg(
        *(F.sum(name).alias(name) for name in folder_totals.columns[1:])
    )


def find_auxiliary_result_files(objects: DataFrame) -> DataFrame:
    """Find auxiliary files, such as markers and checksums, under the results folder.

    Matches everything except part files and the summary folder itself.
    """
    path = col("path")
    folder = f"{paths.RESULTS_FOLDER}/"
    is_result_data = path.contains("/part-") | (path == f"{folder}result.csv")
    return objects.where(path.startswith(folder) & ~is_result_data).select(
        "path", "length"
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
