"""Test URL filter rules and host reputation. All hosts are fictitious."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tallyhouse.llm.jobs import URL_RULES
from tallyhouse.llm.url_filter import (
    UrlRule,
    filter_urls,
    compute_host_reputation,
    label_pages,
    estimate_prior_strength,
)
from tests.llm.corpus import with_conflicting_columns

PAGES = "page_id long, url string"
OUTCOMES = "url string, bad boolean"


def outcomes(spark, counts_by_host: dict[str, tuple[int, int]]):
    rows = [
        (f"https://{host}/", i < n_bad)
        for host, (n_bad, n_pages) in counts_by_host.items()
        for i in range(n_pages)
    ]
    return spark.createDataFrame(rows + [("https://unlabelled.test/", None)], OUTCOMES)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "HTTP://A.Example.ORG/es/x?y#z",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("x://com/de/a://b/", "com", "/de/a://b/", "com/de/", "block"),
        (
            "http://É.test/tie\n" + "a" * 100_000,
            "É.test",
            "/tie\n" + "a" * 100_000,
            "test/tie",
            "block",
        ),
        ("example.com/de/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([(None, case[0]) for case in cases], PAGES)
    )
    rules = [
        *URL_RULES,
        UrlRule("allow", "test", "/tie"),
        UrlRule("block", "test", "/tie"),
    ]
    result = filter_urls(pages, spark.createDataFrame([], OUTCOMES), rules).select(
        "host", "path", "rule", "verdict"
    )
    assert Counter(map(tuple, result.collect())) == Counter(case[1:] for case in cases)


def test_hosts_inherit_domain_reputation(large_scale_spark):
    spark = large_scale_spark
    counts_by_host = {
        f"{subdomain}.site{i}.test": (i % 3, 20)
        for i in range(20)
        for subdomain in ("www", "blog")
    }
    counts_by_host |= {f"h{i}.farm.test": (9, 10) for i in range(8)} | {
        "unlucky.site0.test": (1, 1)
    }
    expected = {
        "https://h1.farm.test/": "block",
        "https://new.farm.test/": "block",
        "https://h1.farm.test/about": "allow",
        "https://unlucky.site0.test/": "allow",
        "https://never-seen.test/": "allow",
    }
    pages = spark.createDataFrame(list(enumerate(expected)), PAGES)
    result = filter_urls(
        pages,
        with_conflicting_columns(outcomes(spark, counts_by_host)),
        [UrlRule("allow", "farm.test", "/about")],
    )
    assert [row.verdict for row in sorted(result.collect())] == list(expected.values())


def test_shrinkage_matches_manual_calculation(spark):
    hosts = spark.createDataFrame(
        [("me@b.shop.co.uk:8080",), ("192.0.2.7:80",), ("",)], "host string"
    )
    reputation_by_host = {
        row.host: row
        for row in compute_host_reputation(
            hosts, outcomes(spark, {"a.shop.co.uk": (8, 10)})
        ).collect()
    }
    # The smoothed global rate is 9/12. Each level shrinks its 8/10 towards its parent's rate with a prior strength of 10.
    assert {
        host: (row.suffix, row.domain, round(row.bad_share, 9))
        for host, row in reputation_by_host.items()
    } == {
        "a.shop.co.uk": ("co.uk", "shop.co.uk", 0.79375),
        "me@b.shop.co.uk:8080": ("co.uk", "shop.co.uk", 0.7875),
        "192.0.2.7:80": ("", "192.0.2.7", 0.75),
        "unlabelled.test": ("test", "unlabelled.test", 0.75),
        "": ("", "", 0.75),
    }
    rng = random.Random(0)
    posterior_samples = sorted(
        rng.betavariate(20 * 0.79375, 20 * 0.20625) for _ in range(20_000)
    )
    assert reputation_by_host["a.shop.co.uk"].lower_bound == pytest.approx(
        posterior_samples[1000], abs=0.02
    )


def test_recovers_known_prior_strength(spark):
    rng, child_counts = random.Random(0), []
    for _ in range(3000):
        bad_rate, n_pages = rng.betavariate(4, 16), rng.randint(1, 60)
        child_counts.append(
            (n_pages, sum(rng.random() < bad_rate for _ in range(n_pages)))
        )
    parent_counts = tuple(map(sum, zip(*child_counts)))
    counts = spark.createDataFrame(
        [child + parent_counts for child in child_counts],
        ["n", "n_bad", "parent_n", "parent_bad"],
    )
    assert estimate_prior_strength(counts) == pytest.approx(20, rel=0.15)


def test_pages_are_labelled_by_visible_text(spark):
    pages = [
        (
            "plain",
            "<script>a=$&&b||c</script><p>It&#x27;s a plain sentence, and a &quot;quote&quot;.</p>",
        ),
        ("noisy", "<p>buy$$$ now!! a&amp;&amp;&amp;</p>"),
        ("blank", "<style>*{}</style> <br>"),
        ("none", None),
    ]
    labelled = label_pages(spark.createDataFrame(pages, "url string, html string"))
    assert dict(labelled.collect()) == {
        "plain": False,
        "noisy": True,
        "blank": True,
        "none": None,
    }


def test_handles_empty_tables(spark):
    assert filter_urls(
        spark.createDataFrame([], PAGES), spark.createDataFrame([], OUTCOMES)
    ).isEmpty()
