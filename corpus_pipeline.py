"""Pipeline from raw documents to training tokens: quality filter, exact and near dedup, mix, tokenise.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All stages
except the last preserve the input columns, regardless of their names. Null texts are treated as empty, null
and duplicate ids are allowed, and empty input produces empty output; see the operators for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from ledgerflow.llm.exact_dedup import mark_exact_duplicates
from ledgerflow.llm.mixing import apply_mix_plan, plan_mix
from ledgerflow.llm.near_dedup import mark_near_duplicates
from ledgerflow.llm.quality_classifier import score_quality
from ledgerflow.llm.reports import (
    SOURCE_WEIGHTS,
    train_quality_model,
    read_table,
    tokenize_documents,
)
from ledgerflow.llm.tables import ensure_parallelism, materialize_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents accepted by a quality classifier trained on the corpus's labelled documents."""
    scored = score_quality(
        _pack_operator_input(docs), train_quality_model(spark, sf_dir)
    )
    return scored.where("predicted = 1").select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the smallest id."""
    return (
        mark_exact_duplicates(_pack_operator_input(docs))
        .where("kept")
        .select("document.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return (
        mark_near_duplicates(_pack_operator_input(docs))
        .where("kept")
        .select("document.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each document appears zero to three times and keeps its id."""
    return apply_mix_plan(
        plan_mix(_pack_operator_input(docs, "source"), SOURCE_WEIGHTS)
    ).select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text."""
    return tokenize_documents(docs.select("doc_id", "text"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_round_trip", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materialising each stage's output as Parquet for the next."""
    docs = ensure_parallelism(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs


def _pack_operator_input(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the operator's inputs and pack the full row in a struct, so no output overwrites a column."""
    return docs.select("doc_id", "text", *extra_columns, struct("*").alias("document"))
