"""Reads text files as CSV records using Spark's text source, which splits large files across tasks.

Spark's CSV reader uses one task per file when quoted fields may contain line feeds. Here, a line continues
a record if it is preceded by an odd number of quotes. Each split counts its records for both starting quote
states, and a window over the split totals selects the correct one (Ge et al., "Speculative Distributed CSV
Data Parsing for Big Data Analytics", 2019). Files with balanced quotes on every line do not need this step.
"""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    shiftleft,
    sort_array,
    struct,
    when,
)

from ledgerflow.functions.csv_text import is_blank, strip_carriage_return
from ledgerflow.locations import Location, PathLike, resolve_location
from ledgerflow.operators.skew import join_null_safe, apply_join_hint
from ledgerflow.session import materialise_checkpoint
from ledgerflow.sources.listing import FileSet
from ledgerflow.sources.scans import scan_paths

# `monotonically_increasing_id` stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


class NumberedLines(NamedTuple):
    """Lines from a set of files, annotated with their CSV record numbers.

    Attributes:
        lines: One row per line, with `path`, `line_pos`, the `record` fragment, the `opens_record` and
            `closes_record` flags, `record_no` (0 is the header) and the file's `n_rows`.
        counts: `path` and `n_rows` for each file with a header. Reading these does not rescan the text.
    """

    lines: DataFrame
    counts: DataFrame


def scan_records(files: FileSet, quoted_line_feeds: bool = True) -> DataFrame:
    """Apply `scan_listed_records` to a file set of any size."""
    return files.scanned(
        partial(scan_listed_records, quoted_line_feeds=quoted_line_feeds)
    )


def scan_listed_records(
    spark: SparkSession,
    root: PathLike,
    paths: Iterable[str],
    quoted_line_feeds: bool = True,
) -> DataFrame:
    """Return `path`, `line_pos` and `record` for all records, including headers, for validation.

    `line_pos` is only a sort key within a file. A record with an unclosed quote is always malformed,
    so only its first line is returned. If `quoted_line_feeds` is False, each line is treated as a
    record and the files are read only once.
    """
    root = resolve_location(spark, root)
    paths = set(paths)
    lines = _scan_lines(spark, root, paths)
    unbalanced_files = lines.where("odd_quotes = 1").select("path").distinct()
    multiline_paths = (
        {row.path for row in unbalanced_files.collect()} if quoted_line_feeds else set()
    )
    if not multiline_paths:
        return _lines_to_records(lines)
    numbered_lines = _number_lines(
        _scan_lines(spark, root, multiline_paths)
    ).lines.where("opens_record OR NOT never_closes")
    assembled_records = _assemble_records(numbered_lines).select(
        "path", "line_pos", "record"
    )
    return _lines_to_records(_scan_lines(spark, root, paths - multiline_paths)).union(
        assembled_records
    )


def scan_numbered_lines(
    files: FileSet, quoted_line_feeds: bool = True
) -> NumberedLines:
    """Return lines with their record numbers, for jobs that do not need fully assembled records."""
    lines = files.scanned(_scan_lines)
    return _number_lines(
        lines if quoted_line_feeds else lines.withColumn("odd_quotes", lit(0))
    )


def scan_numbered_records(files: FileSet, quoted_line_feeds: bool = True) -> DataFrame:
    """Return `path`, `n_rows`, `record_no`, `line_pos` and the full text of each `record`."""
    return _assemble_records(scan_numbered_lines(files, quoted_line_feeds).lines)


def find_files_with_rows(files: FileSet) -> DataFrame:
    """Return the `path` of each file with a data record. Only an open header quote requires full parsing."""

    def scan_page(spark: SparkSession, root: Location, paths: list[str]) -> DataFrame:
        lines = _scan_lines(spark, root, paths).where(_has_text())
        first_unbalanced_pos = F.min(when(col("odd_quotes") == 1, col("line_pos")))
        is_ambiguous = first_unbalanced_pos.eqNullSafe(F.min("line_pos")).alias(
            "is_unsure"
        )
        candidate_files = materialise_checkpoint(
            lines.groupBy("path")
            .agg(count("*").alias("n"), is_ambiguous)
            .where("n > 1")
        )
        files_with_rows = candidate_files.where("NOT is_unsure").select("path")
        if ambiguous_paths := [
            row.path for row in candidate_files.where("is_unsure").collect()
        ]:
            record_counts = (
                scan_listed_records(spark, root, ambiguous_paths)
                .groupBy("path")
                .count()
            )
            files_with_rows = files_with_rows.union(
                record_counts.where("count > 1").select("path")
            )
        return files_with_rows

    return files.scanned(scan_page)


def _scan_lines(spark: SparkSession, root: Location, paths: Iterable[str]) -> DataFrame:
    """Read raw lines. The text source strips a byte order mark and passes invalid UTF-8 through unchanged."""
    lines = scan_paths(
        spark, root, paths, lambda patterns: spark.read.text(patterns, lineSep="\n")
    )
    line = col("value")
    split = col("metadata.file_block_start")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    # Order by split offset, then by row index in the task; the shift keeps split ranges from overlapping.
    line_pos = shiftleft(split, 16) + monotonically_increasing_id().bitwiseAND(
        _ROW_INDEX_MASK
    )
    return lines.select(
        "path",
        split.alias("split"),
        line_pos.alias("line_pos"),
        line.alias("line"),
        (quote_count % 2).alias("odd_quotes"),
    )


def _has_text() -> Column:
    return ~is_blank(strip_carriage_return(col("line")))


def _lines_to_records(lines: DataFrame) -> DataFrame:
    record = strip_carriage_return(col("line"))
    return lines.where(_has_text()).select("path", "line_pos", record.alias("record"))


def _number_lines(lines: DataFrame) -> NumberedLines:
    """Assign a record number to each line.

    `parity` is the number of quotes preceding a line within its split, modulo 2. `outside` is the
    parity at which a line in that split starts outside a quoted field.
    """
    odd_quotes = col("odd_quotes")
    parity = col("parity")
    unquoted_parity = col("outside")
    split_window = Window.partitionBy("path", "split").orderBy("line_pos")
    split_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lines = lines.withColumn(
        "parity", (F.sum(odd_quotes).over(split_window) - odd_quotes) % 2
    )
    speculative_counts = {
        f"if_{n}": count_if(_has_text() & (parity == n)).over(split_window)
        for n in (0, 1)
    }
    lines = materialise_checkpoint(lines.withColumns(speculative_counts))

    file_window = Window.partitionBy("path")
    records_started = when(unquoted_parity == 0, col("if_0")).otherwise(col("if_1"))
    splits = lines.groupBy("path", "split").agg(
        F.sum(odd_quotes).alias("odd_quotes"),
        *(F.max(name).alias(name) for name in (*speculative_counts, "line_pos")),
    )
    splits = splits.withColumn(
        "outside",
        (F.sum(odd_quotes).over(file_window.orderBy("split")) - odd_quotes) % 2,
    ).select(
        "path",
        "split",
        "outside",
        (
            F.sum(records_started).over(file_window.orderBy("split")) - records_started
        ).alias("records_before"),
        (F.sum(records_started).over(file_window) - 1).alias("n_rows"),
        (F.sum(odd_quotes).over(file_window) % 2 == 1).alias("ends_open"),
        F.max("line_pos").over(file_window).alias("last_pos"),
    )

    record_no = col("records_before") + records_started - 1
    closes_record = ((parity + odd_quotes) % 2 == unquoted_parity) | (
        col("line_pos") == col("last_pos")
    )
    splits = materialise_checkpoint(splits)
    lines_with_offsets = join_null_safe(
        lines, apply_join_hint(splits), ["path", "split"]
    )
    numbered_lines = lines_with_offsets.where(
        _has_text() | (parity != unquoted_parity)
    ).select(
        "path",
        "n_rows",
        record_no.alias("record_no"),
        "line_pos",
        when(closes_record, strip_carriage_return(col("line")))
        .otherwise(col("line"))
        .alias("record"),
        (parity == unquoted_parity).alias("opens_record"),
        closes_record.alias("closes_record"),
        (col("ends_open") & (record_no == col("n_rows"))).alias("never_closes"),
    )
    return NumberedLines(
        numbered_lines,
        splits.where("split = 0 AND n_rows >= 0").select("path", "n_rows"),
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    keys = ("path", "n_rows", "record_no")
    is_single_line = col("opens_record") & col("closes_record")
    fragments = sort_array(collect_list(struct("line_pos", "record")))["record"]
    multiline_records = (
        lines.where(~is_single_line)
        .groupBy(*keys)
        .agg(F.min("line_pos"), concat_ws("\n", fragments))
    )
    return (
        lines.where(is_single_line)
        .select(*keys, "line_pos", "record")
        .union(multiline_records)
    )
