"""Rejects short and repetitive documents, and strips boilerplate lines repeated across a host's documents.

Uses only built-in Spark functions. Per-document metrics are array expressions, so words are never
shuffled; only line hashes are.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from ledgerflow.llm.arrays import let
from ledgerflow.llm.documents import (
    WORD_PATTERN,
    document_text,
    pack_rows,
    collapse_whitespace,
    unpack_rows,
)
from ledgerflow.llm.tables import materialize_table
from ledgerflow.operators.skew import join_null_safe

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
OUTPUT_COLUMNS = (
    *METRIC_COLUMNS,
    "base_failed",
    "kept",
    "n_common_lines",
    "n_clean_words",
    "clean_text",
)

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the raw text, per-host line frequency, and the text remaining after cleaning."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_clean_words: int = 20
    min_clean_share: float = 0.3


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `METRIC_COLUMNS`, `base_failed`, `kept`, `n_common_lines`, `n_clean_words` and `clean_text`.

    A line is common, and removed from `clean_text`, if its document frequency within the host exceeds
    both line thresholds. Matching ignores case, whitespace and numeric values; blank lines are always kept.
    A document is kept unless its raw text fails (`base_failed`) or too few words remain after cleaning.
    Null is treated as a regular host. Rows with the same id, host and text count as one document and get
    the same result. A null text has no words, so it fails.
    """
    text = document_text()
    doc_key = struct(col("doc_id"), xxhash64(text, array(host_col)).alias("variant"))
    common_lines = _find_common_lines(
        docs.select(
            doc_key.alias("document"), col(host_col).alias("host"), text.alias("text")
        ),
        rules,
    )
    rows = pack_rows(
        docs, OUTPUT_COLUMNS, document=doc_key, measures=compute_text_metrics(text)
    )
    rows = join_null_safe(rows, common_lines, ["document"], "left").select(
        "*", "measures.*"
    )

    n_words = col("n_words")
    n_clean_words = col("n_words") - coalesce("n_common_words", lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_few_clean_words = (n_clean_words < rules.min_clean_words) | (
        n_clean_words < rules.min_clean_share * n_words
    )
    line_numbers = coalesce("line_numbers", array())
    return unpack_rows(
        rows,
        *METRIC_COLUMNS,
        base_failed=base_failed,
        kept=~base_failed & ~too_few_clean_words,
        n_common_lines=size(line_numbers).cast("long"),
        n_clean_words=n_clean_words,
        clean_text=_remove_lines(document_text("row.text"), line_numbers),
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct with the fields in `METRIC_COLUMNS`.

    The metrics count words, word characters, symbols, non-blank lines that duplicate an earlier line,
    and words covered by a repeated trigram.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    duplicate_lines = let(
        sort_array(lines),
        lambda sorted_lines: F.filter(
            sorted_lines, lambda line, i: line == get(sorted_lines, i - 1)
        ),
    )

    def build_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            size(duplicate_lines),
            _count_covered_words(_find_repeated_windows(words)),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_metrics)


def _find_repeated_windows(words: Column) -> Column:
    """Return the sorted start offsets of the word windows that occur more than once.

    Candidates are found cheaply by sorting longs that pack a 32-bit hash (high bits) with the offset (low
    bits). Only the candidates are then sorted by their text, so hash collisions do not affect the result.
    """

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        window_hash = F.hash(*(words[start + i] for i in range(WINDOW_WORDS)))
        return shiftleft(window_hash.cast("long"), 32) + start

    def resolve_window(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**31 - 1).cast("int")
        window = concat_ws(" ", *(words[start + i] for i in range(WINDOW_WORDS)))
        return struct(window.alias("window"), start.alias("start"))

    first_words = F.slice(words, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0)))
    candidates = _keep_duplicates_by_key(
        transform(first_words, pack_hash_and_start), lambda x: shiftright(x, 32)
    )
    repeated_windows = _keep_duplicates_by_key(
        transform(candidates, resolve_window), lambda x: x["window"]
    )
    return sort_array(transform(repeated_windows, lambda x: x["start"]))


def _keep_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: (key(x) == key(get(sorted_values, i - 1)))
            | (key(x) == key(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), keep_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted `starts`, without double-counting overlaps."""

    def count_per_window(offsets: Column) -> Column:
        return transform(
            offsets, lambda x, i: least(get(offsets, i + 1) - x, lit(WINDOW_WORDS))
        )

    return aggregate(let(starts, count_per_window), lit(0), lambda acc, x: acc + x)


def _find_common_lines(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the sorted `line_numbers` and `n_common_words` for each document that has common lines."""
    lines = texts.select(
        "document", "host", posexplode(split("text", "\n")).alias("number", "line")
    )
    lines = lines.withColumn("line", trim(collapse_whitespace(col("line"))))
    n_spaces = octet_length("line") - octet_length(replace("line", lit(" ")))
    lines = lines.withColumns(
        {
            "words": when(col("line") == "", 0).otherwise(n_spaces + 1),
            "line": xxhash64(lower(regexp_replace("line", "[0-9]+", "0"))),
        }
    )
    lines = materialize_table(lines)

    doc_count = count_distinct("document")
    host_counts = (
        lines.where("number = 0").groupBy("host").agg(doc_count.alias("host_documents"))
    )
    line_counts = (
        lines.where("words > 0")
        .groupBy("host", "line")
        .agg(doc_count.alias("documents"))
    )
    line_counts = join_null_safe(
        line_counts.where(col("documents") > rules.max_line_documents),
        host_counts,
        ["host"],
    )
    common_lines = line_counts.where(
        col("documents") > rules.max_line_share * col("host_documents")
    )
    lines_by_doc = join_null_safe(
        lines, common_lines.select("host", "line"), ["host", "line"]
    ).groupBy("document")
    # Use collect_set because duplicate input rows contribute the same lines more than once.
    lines_by_doc = lines_by_doc.agg(
        sort_array(collect_set(struct("number", "words"))).alias("lines")
    )
    return lines_by_doc.select(
        "document",
        col("lines.number").alias("line_numbers"),
        aggregate("lines.words", lit(0), lambda acc, x: acc + x).alias(
            "n_common_words"
        ),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return concat_ws("\n", transform(remaining_indices, lambda i: lines[i]))

    return let(split(text, "\n"), join_remaining_lines)
