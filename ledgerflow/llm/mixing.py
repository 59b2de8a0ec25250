"""Mix data sources to target weights using only built-in Spark functions.

Each source's target is filled with whole epochs first. The remainder is a weighted sample without
replacement (Efraimidis and Spirakis, 2006): documents are sorted by an exponential key divided by
their quality, and selected until their cumulative word count is closest to the remainder.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ledgerflow.llm.documents import (
    document_text,
    pack_rows,
    unpack_rows,
    with_duplicate_index,
    word_count,
)
from ledgerflow.llm.quality_rules import SYMBOL_PATTERN
from ledgerflow.llm.tables import materialize_table
from ledgerflow.operators.ordering import with_preceding_sums
from ledgerflow.operators.skew import join_null_safe, broadcast_if_small

OUTPUT_COLUMNS = ("size", "source_size", "target", "n_copies", "taken")
MIN_QUALITY = 1e-6


def prose_quality(text: Column) -> Column:
    """Return a sampling weight that is 1 for plain prose and halves for every 5% of symbol content."""
    return F.pow(
        0.5, 20 * regexp_count(text, lit(SYMBOL_PATTERN)) / (octet_length(text) + 1)
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[int],
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add `n_copies` and the word counts `size`, `source_size`, `target` (per source) and `taken`.

    `weights` is either a DataFrame of `source` and integer `weight`, where missing sources get weight 0,
    or a sequence cycled over the sources in code point order, nulls last. The total budget is
    `budget_share` of all words. Each source is capped at `max_epochs` times its size, and any shortfall
    is redistributed to the others where possible. Each source ends within half a document of its target.

    `quality` defaults to `prose_quality`; null, NaN and non-positive values get the lowest sampling
    priority. The result is deterministic for the same rows and `seed`. Duplicate rows count as separate
    documents, and null text has size 0.
    """
    quality = prose_quality(document_text()) if quality is None else quality
    columns = {
        "source": col("source"),
        "size": word_count(document_text()),
        "key": _sampling_key(quality, seed),
    }
    rows = pack_rows(docs, OUTPUT_COLUMNS, **columns)

    # Rows with the same key are duplicates. Aggregate them so each key is sorted as a single row.
    key_totals = materialize_table(
        rows.groupBy("source", "key").agg(
            F.sum("size").alias("words"), count("*").alias("n_rows")
        )
    )
    sources = key_totals.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = _with_targets(_with_weights(sources, weights), budget_share, max_epochs)
    sources = materialize_table(
        join_null_safe(
            sources, _find_sampling_cutoffs(key_totals, sources), ["source"], "left"
        )
    )

    is_cutoff = col("key") == col("last_key")
    is_partial_group = col("last_taken") < col("last_rows")
    needs_tiebreak = not sources.where(
        is_partial_group & (col("last_taken") > 0)
    ).isEmpty()
    rows = join_null_safe(rows, broadcast_if_small(sources), ["source"])
    rows = with_duplicate_index(
        rows, "source", is_cutoff & is_partial_group if needs_tiebreak else None
    )
    is_sampled = (col("key") < col("last_key")) | (
        is_cutoff & (col("repeat") < col("last_taken"))
    )
    n_copies = col("epochs") + when(is_sampled, 1).otherwise(0)
    return unpack_rows(
        rows,
        "size",
        "source_size",
        "target",
        n_copies=n_copies,
        taken=n_copies * col("size"),
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Replicate each document in a `plan_mix` result `n_copies` times and drop the plan columns."""
    repeats = explode(array_repeat(lit(0), col("n_copies").cast("int")))
    return plan.withColumn("n_copies", repeats).drop(*OUTPUT_COLUMNS)


def _sampling_key(quality: Column, seed: int) -> Column:
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", document_text()), 12)
    weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(MIN_QUALITY))
    return -log((hash_bits + 0.5) / 2**52) / least(weight, lit(1 / MIN_QUALITY))


def _with_weights(sources: DataFrame, weights: DataFrame | Sequence[int]) -> DataFrame:
    """Add `weight` and `earlier_words`, the total size of all preceding sources in sort order."""
    sources = with_preceding_sums(
        _with_null_source_flag(sources),
        ["no_source", "source"],
        place=lit(1),
        earlier_words=col("source_size"),
    )
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
        if dict(source_weights.dtypes)["weight"] != "bigint":
            raise TypeError("source weights must be integers")
        sources, weight = join_null_safe(
            sources, source_weights, ["source"], "left"
        ), col("weight")
    else:
        weight_cycle = lit([operator.index(weight) for weight in weights])
        weight = weight_cycle[(col("place") % len(weights)).cast("int")]
    weight = greatest(weight, lit(0)).cast("long")
    return sources.select(
        "source", "source_size", "earlier_words", weight.alias("weight")
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target` word count and the number of whole `epochs` it covers.

    Sources reach their caps in order of size per unit weight. Treating any prefix of that order as
    capped gives a lower bound on the words per unit weight left for the remaining sources, so the
    maximum over all prefixes is the exact value.
    """
    size = col("source_size")
    weight = col("weight")
    total_words, total_weight = sources.agg(F.sum(size), F.sum(weight)).first()
    weighted_sources = sources.where(weight > 0).withColumn("room", size / weight)
    weighted_sources = with_preceding_sums(
        weighted_sources, ["room", "source"], capped=max_epochs * size, used=weight
    )
    remaining_words = budget_share * (total_words or 0) - col("capped")
    remaining_per_weight = remaining_words / ((total_weight or 0) - col("used"))
    words_per_weight = (
        weighted_sources.agg(F.max(remaining_per_weight)).first()[0] or 0.0
    )

    target = least(words_per_weight * weight, (max_epochs * size).cast("double"))
    return sources.withColumns(
        {"target": target, "epochs": floor(target / greatest(size, lit(1)))}
    )


def _find_sampling_cutoffs(key_totals: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the key at which each source reaches its target, with its total and sampled row counts.

    Running totals come from one global sort, so a large source is spread across many tasks.
    """
    words = col("words")
    key_totals = with_preceding_sums(
        _with_null_source_flag(key_totals), ["no_source", "source", "key"], before=words
    )
    sample_budget = col("target") - col("epochs") * col("source_size")
    remaining = sample_budget - (col("before") - col("earlier_words"))
    cutoffs = join_null_safe(key_totals, broadcast_if_small(sources), ["source"]).where(
        (remaining > 0) & (remaining <= words)
    )
    return cutoffs.select(
        "source",
        col("key").alias("last_key"),
        col("n_rows").alias("last_rows"),
        F.round(col("n_rows") * remaining / words).alias("last_taken"),
    )


def _with_null_source_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("no_source", col("source").isNull())
