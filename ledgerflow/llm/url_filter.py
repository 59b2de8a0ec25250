"""Classify URLs using explicit allow/block rules, falling back to host reputation.

Reputation is a hierarchical empirical Bayes estimate. The bad-page rate of each suffix, registered domain
and host has a beta prior centred on its parent level. The prior strength is estimated from the variance
between siblings. A host is blocked only if the lower bound of its posterior exceeds the threshold.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    var_samp,
    when,
)

from ledgerflow.llm.documents import pack_rows, unpack_rows
from ledgerflow.llm.tables import materialize_table
from ledgerflow.operators.skew import join_null_safe

OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "bad_share", "bad_share_bound")
HOST_LEVELS = ("suffix", "domain", "site")

# Common multi-label public suffixes. Pass the full Public Suffix List for a production crawl.
PUBLIC_SUFFIXES = (
    "ac.uk blogspot.com co.in co.jp co.nz co.uk co.za com.ar com.au com.br com.cn com.mx github.io "
    "gov.uk org.uk"
).split()

# Keywords for gambling, pharmacy and adult spam.
SPAM_WORDS = "bets betting casino cialis jackpot pills poker porn viagra xxx".split()

# Minimum and maximum prior strength, as a pseudo-count of pages.
PRIOR_STRENGTH_RANGE = (2.0, 200.0)


class UrlRule(NamedTuple):
    """An "allow" or "block" rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def is_bad_page(html: Column) -> Column:
    """Flag pages whose text contains spam keywords or is more than 5% symbols.

    Intended as a weak label for crawls without labelled pages. Returns null if `html` is null.
    """
    text = lower(regexp_replace(html, r"<[^<>]*+>|&#?\w++;", " "))
    words = split(text, "[^a-z]+")
    n_symbols = regexp_count(text, lit("[!#$%&*|]"))
    return arrays_overlap(words, lit(SPAM_WORDS)) | (
        n_symbols > 0.05 * octet_length(text)
    )


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    z_score: float = 1.645,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_share` and `bad_share_bound` based on each page's `url`.

    `labels` holds a `url` and `is_bad` for each labelled page; null labels and hostless URLs are ignored.
    The longest matching rule takes precedence, with ties going to the first. If no rule matches, a page
    is blocked when its lower bound, `z_score` standard deviations below the posterior mean, exceeds
    `max_bad_share`. Hosts without labels fall back to their prior. A null URL, or one without "://", gets
    an empty host and path and is allowed. Rows are evaluated independently, so IDs may be null or
    duplicated.
    """
    packed_df = pack_rows(pages, OUTPUT_COLUMNS, **_parse_url()).withColumns(
        _host_hierarchy(col("host"), public_suffixes)
    )
    labelled_df = labels.select(
        _parse_url()["host"].alias("host"), col("is_bad").cast("int").alias("is_bad")
    )
    labelled_df = labelled_df.where("host != '' AND is_bad IS NOT NULL")
    labelled_df = labelled_df.withColumns(_host_hierarchy(col("host"), public_suffixes))
    counts = materialize_table(
        labelled_df.groupBy(*HOST_LEVELS).agg(
            count("*").alias("n"), F.sum("is_bad").alias("bad")
        )
    )

    reputations = _compute_site_reputations(
        packed_df.select(*HOST_LEVELS).distinct(), counts
    )
    bound = _lower_bound(col("bad_share"), col("evidence"), z_score)
    packed_df = join_null_safe(
        packed_df,
        reputations.select("site", "bad_share", bound.alias("bad_share_bound")),
        ["site"],
    )

    rule = _match_rule(rules)
    is_blocked = (col("host") != "") & (col("bad_share_bound") > max_bad_share)
    verdict = coalesce(rule["verdict"], when(is_blocked, "block").otherwise("allow"))
    return unpack_rows(
        packed_df.withColumns({"rule": rule["name"], "verdict": verdict}),
        *OUTPUT_COLUMNS,
    )


def _parse_url() -> dict[str, Column]:
    url, pattern = coalesce(col("url"), lit("")), "://([^/?#]*)([^?#]*)"
    host = translate(
        regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase
    )
    return {"host": host, "path": regexp_extract(url, pattern, 2)}


def _host_hierarchy(host: Column, public_suffixes: Sequence[str]) -> dict[str, Column]:
    """Derive the `suffix`, `domain` and `site` columns from a host.

    `site` is the host without user info, port or trailing dot. An IP address is its own domain.
    """
    site = regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
    depths = sorted({suffix.count(".") + 1 for suffix in public_suffixes})
    suffix, domain = substring_index(site, ".", -1), substring_index(site, ".", -2)
    for depth in depths:
        is_public_suffix = substring_index(site, ".", -depth).isin(*public_suffixes)
        suffix = when(is_public_suffix, substring_index(site, ".", -depth)).otherwise(
            suffix
        )
        domain = when(
            is_public_suffix, substring_index(site, ".", -depth - 1)
        ).otherwise(domain)
    is_ip_address = site.rlike(r"^([0-9.]+\z|\[)")
    return {
        "suffix": when(is_ip_address, "").otherwise(suffix),
        "domain": when(is_ip_address, site).otherwise(domain),
        "site": site,
    }


def _compute_site_reputations(sites: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each site's posterior mean (`bad_share`) and effective sample size (`evidence`).

    Unlabelled sites are included. Counts are aggregated bottom-up as effective counts (`voice`), capped
    at the prior strength plus one so that one very large host cannot get its siblings blocked. Priors
    are propagated top-down: a node's prior is its parent's posterior excluding the node's own
    contribution, and is never stronger than that leave-one-out posterior.
    """
    n = col("n")
    n_bad = col("bad")
    effective_count = col("voice")
    zero_counts = sites.withColumns({"n": lit(0), "bad": lit(0)})
    nodes = (
        counts.unionByName(zero_counts)
        .groupBy(*HOST_LEVELS)
        .agg(F.sum(n).alias("n"), F.sum(n_bad).alias("bad"))
    )
    nodes, levels = materialize_table(nodes), []
    for parent_keys in (
        HOST_LEVELS[:depth] for depth in reversed(range(len(HOST_LEVELS)))
    ):
        prior_strength = _estimate_prior_strength(nodes, parent_keys)
        discount = (prior_strength + 1) / (prior_strength + n)
        nodes = nodes.withColumns(
            {"voice": n * discount, "bad_voice": n_bad * discount}
        )
        levels.append((nodes, parent_keys, prior_strength))
        nodes = nodes.groupBy(*parent_keys).agg(
            F.sum(effective_count).alias("n"), F.sum("bad_voice").alias("bad")
        )

    total_count, total_bad = nodes.fillna(0).first()
    global_posterior = {
        "bad_share": lit((total_bad + 1) / (total_count + 2)),
        "evidence": lit(total_count + 2),
    }
    leave_one_out_count = col("evidence") - effective_count
    posteriors = None
    prior_mean = (
        col("bad_share") * col("evidence") - col("bad_voice")
    ) / leave_one_out_count
    for nodes, parent_keys, prior_strength in reversed(levels):
        nodes = (
            join_null_safe(nodes, posteriors, parent_keys)
            if parent_keys
            else nodes.withColumns(global_posterior)
        )
        prior_weight = 1 / (1 / prior_strength + 1 / leave_one_out_count)
        posteriors = nodes.select(
            *HOST_LEVELS[: len(parent_keys) + 1],
            ((n_bad + prior_weight * prior_mean) / (n + prior_weight)).alias(
                "bad_share"
            ),
            (n + prior_weight).alias("evidence"),
        )
    return posteriors


def _estimate_prior_strength(nodes: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the strength (alpha + beta) of the beta prior by the method of moments.

    Excluding sampling noise, the variance of sibling rates is mean * (1 - mean) / (alpha + beta + 1).
    Returns the minimum strength if no node has a sibling.
    """
    bad_share = col("bad") / col("n")
    n_siblings = count("*")
    mean = avg(bad_share)
    variance = var_samp(bad_share)
    sampling_variance = avg(bad_share * (1 - bad_share) / (col("n") - 1))
    sibling_stats = (
        nodes.where("n >= 2")
        .groupBy(*parent_keys)
        .agg(
            ((n_siblings - 1) * (variance - sampling_variance)).alias("excess"),
            (
                (n_siblings - 1)
                * (mean * (1 - mean) + try_divide(variance, n_siblings))
            ).alias("scope"),
        )
    )
    correlation = sibling_stats.agg(
        try_divide(F.sum("excess"), F.sum("scope"))
    ).first()[0]
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    if correlation is None:
        return min_strength
    return max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)


def _lower_bound(mean: Column, concentration: Column, z_score: float) -> Column:
    """Return the mean of a beta distribution minus `z_score` standard deviations, clipped at zero.

    `concentration` is the distribution's alpha + beta.
    """
    return greatest(
        mean - z_score * sqrt(mean * (1 - mean) / (concentration + 1)), lit(0.0)
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<name:string,verdict:string>"))
