"""Tests for URL rules and host reputation. All hosts and labels are synthetic."""

import numpy as np
import pytest

from barmill.llm.queries import URL_RULES
from barmill.llm.url_filter import UrlRule, host_reputation, classify_urls
from barmill.operators import joins
from tests.llm.corpus import (
    CLASHING_NAMES,
    collect_sorted,
    table,
    with_clashing_columns,
)

PAGES = "page_id long, url string"
OUTCOMES = "url string, bad boolean"


def make_labelled_urls(host, bad_count, good_count):
    return [(f"http://{host}/", True)] * bad_count + [
        (f"http://{host}/", False)
    ] * good_count


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.COM/en/x?q=/1#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("x://net/fr/a://b/", "net", "/fr/a://b/", "net/fr/", "block"),
        ("http://É.org#/x", "É.org", "", None, "allow"),
        (
            "http://a.org/" + "x\n" * 50_000,
            "a.org",
            "/" + "x\n" * 50_000,
            None,
            "allow",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = table(spark, enumerate(case[0] for case in cases), PAGES)
    classified_rows = collect_sorted(
        classify_urls(pages, table(spark, [], OUTCOMES), URL_RULES), "page_id"
    )
    assert [
        tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
        for row in classified_rows
    ] == cases


@pytest.mark.parametrize("hosts_differ", [False, True])
def test_shrinkage_toward_parent_domain_depends_on_between_host_variance(
    spark, hosts_differ
):
    outcomes = [
        row
        for n in range(12)
        for subdomain in "abc"
        for row in make_labelled_urls(f"{subdomain}.site{n}.org", 2, 18)
    ]
    outcomes += [
        row
        for subdomain in "abc"
        for row in make_labelled_urls(f"{subdomain}.spam.co.uk", 19, 1)
    ]
    outcomes += make_labelled_urls("news.co.uk", 2, 198) + make_labelled_urls(
        "d.site0.org", 1, 0
    )
    outcomes += make_labelled_urls("hacked.site1.org", 400, 20) if hosts_differ else []
    expected = {
        "unseen.spam.co.uk": "allow" if hosts_differ else "block",
        "user@a.spam.co.uk.:8080": "block",
        "hacked.site1.org": "block" if hosts_differ else "allow",
        "a.site1.org": "allow",
        "d.site0.org": "allow",
        "unseen.co.uk": "allow",
        "unseen.example": "allow",
        "10.0.0.1": "allow",
        "b.spam.co.uk": "allow",
    }
    pages = table(spark, enumerate(f"http://{host}/" for host in expected), PAGES)
    classified_df = classify_urls(
        pages, table(spark, outcomes, OUTCOMES), [UrlRule("allow", "b.spam.co.uk")]
    )
    assert {row["host"]: row["verdict"] for row in classified_df.collect()} == expected


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(3, 7, 400)
    bad_counts = rng.binomial(8, true_rates)
    rows = [
        (f"h{host}.site.org", bool(page < bad_counts[host]))
        for host in range(400)
        for page in range(8)
    ]
    reputation_by_site = {
        row["site"]: row
        for row in host_reputation(
            table(spark, rows, "host string, bad boolean")
        ).collect()
    }
    estimated_rates, lower_bounds = np.array(
        [reputation_by_site[f"h{host}.site.org"][1:] for host in range(400)]
    ).T
    assert estimated_rates == pytest.approx((bad_counts + 3) / 18, abs=0.05)
    assert np.mean((estimated_rates - true_rates) ** 2) < 0.6 * np.mean(
        (bad_counts / 8 - true_rates) ** 2
    )
    assert 0.91 < np.mean(lower_bounds <= true_rates) < 0.99


def test_public_suffix_isolates_tenant_reputations(spark):
    rows = [
        (f"{subdomain}.{tenant}.pages.dev", tenant == "bad")
        for tenant in ("bad", "x", "y")
        for subdomain in "ab" * 20
    ]
    hosts = table(
        spark, rows + [("new.bad.pages.dev", None)], "host string, bad boolean"
    )
    [reputation] = (
        host_reputation(hosts, suffixes=["pages.dev"])
        .filter("site = 'new.bad.pages.dev'")
        .collect()
    )
    assert reputation["bad_share"] > 0.9


def test_classifies_urls_when_hosts_exceed_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    urls = ["http://spam.org/"] * 50 + ["http://news.net/", None]
    outcomes = table(
        spark,
        make_labelled_urls("spam.org", 300, 0) + make_labelled_urls("news.net", 0, 300),
        OUTCOMES,
    )
    classified_rows = collect_sorted(
        classify_urls(
            with_clashing_columns(table(spark, enumerate(urls), PAGES)), outcomes
        ),
        "page_id",
    )
    assert [row["verdict"] for row in classified_rows] == ["block"] * 50 + ["allow"] * 2


def test_handles_nulls_duplicates_column_name_collisions_and_empty_input(spark):
    pages = table(
        spark,
        [(None, None, "old"), (1, "http://a.org/", None)] * 2,
        f"{PAGES}, Verdict string",
    )
    outcomes = table(
        spark, [(None, True), ("http://a.org/", None), (None, None)], OUTCOMES
    )
    classified_rows = collect_sorted(
        classify_urls(with_clashing_columns(pages), outcomes), "page_id"
    )
    assert [(row["page_id"], row["verdict"]) for row in classified_rows] == [
        (None, "allow")
    ] * 2 + [(1, "allow")] * 2
    assert (
        all(classified_rows[0][name] == f"my {name}" for name in CLASHING_NAMES)
        and "Verdict" not in classified_rows[0]
    )
    assert classify_urls(pages.limit(0), outcomes.limit(0)).collect() == []
