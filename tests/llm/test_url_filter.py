"""Tests for URL rule matching on hand-written cases, and for host reputation on synthetic hosts."""

import pytest
from pyspark.sql.functions import col

from ledgerflow.llm.reports import URL_RULES
from ledgerflow.llm.url_filter import filter_urls, is_bad_page
from tests.llm.corpora import collect_checked_rows, with_conflicting_columns

PAGES = "page_id long, url string"
OUTCOMES = "url string, is_bad boolean"

EXPECTED_PARSED_URLS = {
    "https://WWW.Example.NET/en/A?x=/y#z": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://a.net?q=/": ("a.net", "", None, "allow"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "x://m.example.com/de/1://a.org/fr/": (
        "m.example.com",
        "/de/1://a.org/fr/",
        "example.com/de/",
        "block",
    ),
    "http://spam.org/fr/\n1": ("spam.org", "/fr/\n1", "org/fr/", "allow"),
    "://É.Org:80#/fr/": ("É.org:80", "", None, "allow"),
    "http://a.test/" + "x" * 300_000: ("a.test", "/" + "x" * 300_000, None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}

# (bad, good) page counts per host.
HISTORY = {
    **{f"site{n}.test": (1, 30) for n in range(20)},
    **{f"shop{n}.co.uk": (1, 30) for n in range(10)},
    **{f"s{n}.farm.test": (30, 1) for n in range(4)},
    "spam.org": (5000, 0),
    "spam.co.uk": (60, 1),
    "honest.farm.test": (2, 300),
    **{f"s{n}.mill.test": (60, 0) for n in range(4)},
    "unlucky.site0.test": (1, 0),
}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    rows = [*enumerate(EXPECTED_PARSED_URLS), (None, None), (None, None)]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES))
    outcomes_df = spark.createDataFrame(
        [("http://spam.org/", True), ("http://ok.test/", False)] * 50, OUTCOMES
    )
    for row in collect_checked_rows(
        filter_urls(pages_df, outcomes_df, URL_RULES), rows
    ):
        assert (
            row["host"],
            row["path"],
            row["rule"],
            row["verdict"],
        ) == EXPECTED_PARSED_URLS[row["url"]]


@pytest.fixture(scope="module")
def by_host(spark) -> dict[str, dict]:
    outcomes = [(None, True), ("http://site1.test/", None)]
    for host, (n_bad, n_good) in HISTORY.items():
        outcomes += [(f"http://{host}/", True)] * n_bad + [
            (f"http://{host}/", False)
        ] * n_good
    hosts = [
        *HISTORY,
        "new.mill.test",
        "new.co.uk",
        "new.org",
        "new.example",
        "me@spam.org.:8080",
    ]
    rows = [(n, f"http://{host}/") for n, host in enumerate(hosts)]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES))
    result_df = filter_urls(pages_df, spark.createDataFrame(outcomes, OUTCOMES))
    return {row["host"]: row for row in collect_checked_rows(result_df, rows)}


def test_blocks_hosts_only_with_sufficient_host_or_domain_evidence(by_host):
    expected = {"spam.org", "me@spam.org.:8080", "spam.co.uk", "new.mill.test"}
    expected |= {f"s{n}.{domain}.test" for n in range(4) for domain in ("farm", "mill")}
    assert {
        host for host, row in by_host.items() if row["verdict"] == "block"
    } == expected


def test_small_samples_shrink_to_domain_prior_and_large_samples_keep_observed_rate(
    by_host,
):
    assert (
        by_host["site0.test"]["bad_share"]
        < by_host["unlucky.site0.test"]["bad_share"]
        < 0.5
    )
    assert by_host["honest.farm.test"]["bad_share"] == pytest.approx(2 / 302, abs=0.01)
    assert all(
        0 <= row["bad_share_bound"] < row["bad_share"] < 1 for row in by_host.values()
    )


def test_weak_page_labels(spark):
    labels = {
        "<p>Best CASINO!</p>": True,
        "<p>a$$$ b###</p>": True,
        '<a id="poker">Dry &amp; dull': False,
    }
    pages_df = spark.createDataFrame(
        [(html,) for html in [*labels, None]], "html string"
    )
    assert dict(pages_df.select("html", is_bad_page(col("html"))).collect()) == {
        **labels,
        None: None,
    }


def test_empty_input_returns_no_rows(spark):
    pages_df = with_conflicting_columns(spark.createDataFrame([], PAGES))
    assert (
        collect_checked_rows(
            filter_urls(pages_df, spark.createDataFrame([], OUTCOMES), URL_RULES), []
        )
        == []
    )
