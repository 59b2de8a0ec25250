"""Runs each corpus operator with its production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, source), `labels` (doc_id, quality) and `pages` (page_id,
url, html). Each report has one row per document or page, with large values replaced by SHA-256 digests so
that runs are cheap to compare.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size, transform

from ledgerflow.llm.bpe import Tokenizer, read_ranks
from ledgerflow.llm.documents import document_text, collapse_whitespace
from ledgerflow.llm.exact_dedup import mark_exact_duplicates
from ledgerflow.llm.mixing import plan_mix
from ledgerflow.llm.near_dedup import mark_near_duplicates
from ledgerflow.llm.personal_data import find_personal_data
from ledgerflow.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from ledgerflow.llm.quality_rules import apply_quality_rules
from ledgerflow.llm.repeats import total_span_length
from ledgerflow.llm.substring_dedup import remove_repeated_passages
from ledgerflow.llm.suffix_array_dedup import remove_repeated_bytes
from ledgerflow.llm.tables import ensure_parallelism
from ledgerflow.llm.url_filter import UrlRule, filter_urls, is_bad_page

SQL_FOLDER = Path(__file__).parent / "sql"

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def exact_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Report which document is kept for each text, with the digest of the whitespace-normalized text."""
    docs = _read_documents(spark, corpus).withColumn(
        "text_sha256", sha2(collapse_whitespace(document_text()), 256)
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def personal_data(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the counts and digest of each document's strict PII spans, and all spans as `kind:start:end`."""
    spans = col("personal_spans")
    strict_spans = F.filter(spans, lambda span: span["is_strict"])

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return concat_ws(",", formatted)

    return find_personal_data(_read_documents(spark, corpus)).select(
        "doc_id",
        *map(count_strict_spans, ("email", "ip", "card", "phone")),
        sha2(serialize_spans(strict_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    )


def quality_rules(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's metrics and whether it is kept after per-source boilerplate removal."""
    return apply_quality_rules(_read_documents(spark, corpus, "source")).drop(
        "text", "source", "clean_text"
    )


def bpe_round_trip(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    return tokenize_documents(_read_documents(spark, corpus), tokenizer_dir).drop(
        "packed_ids"
    )


def quality_classifier(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's quality score and whether its label was held out from training."""
    docs = _read_documents(spark, corpus)
    scored = score_quality(
        docs, fit_quality_model(docs, _read_training_labels(spark, corpus))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Report how many words each document contributes to a data mix the same size as the corpus."""
    plan = plan_mix(_read_documents(spark, corpus, "source"), SOURCE_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "n_copies")


def near_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether the document is kept."""
    return mark_near_duplicates(_read_documents(spark, corpus)).drop("text")


def suffix_array_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Report per-document results of removing all repeated substrings of at least 400 bytes."""
    return remove_repeated_bytes(_read_documents(spark, corpus)).select(
        "doc_id",
        "n_bytes",
        total_span_length(col("removed_spans")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Report per-document results of removing passages of at least 50 words found in an earlier document."""
    return remove_repeated_passages(_read_documents(spark, corpus)).select(
        "doc_id",
        "n_words",
        total_span_length(col("removed_spans")).alias("n_removed"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def url_filter(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each page's filter decision. Host reputation is computed from the weak labels of all its pages."""
    pages = ensure_parallelism(read_table(spark, corpus, "pages"))
    weak_labels = pages.select("url", is_bad_page(col("html")).alias("is_bad"))
    return filter_urls(pages.select("page_id", "url"), weak_labels, URL_RULES).drop(
        "url"
    )


def train_quality_model(spark: SparkSession, corpus: str) -> QualityModel:
    """Train the quality model on the corpus's labelled documents, excluding the 20% holdout set."""
    return fit_quality_model(
        _read_documents(spark, corpus), _read_training_labels(spark, corpus)
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and return `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256` and `packed_ids`.

    `tokenizer_dir` contains the vocabulary file and defaults to the TOKENIZER_DIR environment variable.
    """
    ranks = read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    encoded = Tokenizer(docs.sparkSession, ranks).round_trip(docs)
    return encoded.select(
        "doc_id",
        (length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read the table at `<corpus>/<name>.parquet`."""
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def _read_documents(spark: SparkSession, corpus: str, *extra_columns: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, corpus, "documents").select("doc_id", "text", *extra_columns)
    )


def _read_training_labels(spark: SparkSession, corpus: str) -> DataFrame:
    return read_table(spark, corpus, "labels").where(~_is_held_out())


def _is_held_out() -> Column:
    """Return whether `doc_id` hashes into the 20% holdout set. Null ids have no label and are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
