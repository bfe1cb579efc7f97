"""Tests for URL rules and link graph trust propagation. All hosts and pages are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyglass.llm import corpus, queries
from tallyglass.llm.link_graph import propagate_trust
from tallyglass.llm.url_filter import Rule, host_links, classify_urls, seed_hosts
from tests.llm.support import assert_no_python
from tests.support import assert_rows_equal

PAGE_SCHEMA = "url string, html string"


def filter_pages(pages_df, rules, blocked_words=()):
    host_scores_df = propagate_trust(
        host_links(pages_df), seed_hosts(pages_df, rules, blocked_words)
    )
    return classify_urls(pages_df, rules, host_scores_df)


def test_trust_and_distrust_match_personalized_pagerank(table, either_size):
    adjacency = np.random.default_rng(0).random((25, 25)) < 0.1
    adjacency[1::2, 0] = True
    rows = [(str(a), str(b)) for a, b in np.argwhere(adjacency)]
    links_df = table(
        "source string, target string", [*rows, rows[0], (None, "1"), ("1", None)]
    )
    seeds = [
        ("1", True),
        ("2", True),
        ("2", True),
        ("0", False),
        (None, True),
        ("3", None),
    ]
    seeds = table("host string, trusted boolean", seeds)
    scores_by_host = {
        row.host: row
        for row in propagate_trust(links_df, seeds, 0.3, tolerance=1e-4).collect()
    }

    np.fill_diagonal(adjacency, False)
    for score_col, edges, seed_ids in [
        ("trust", adjacency, [1, 2]),
        ("distrust", adjacency.T, [0]),
    ]:
        transition = edges / edges.sum(axis=1, keepdims=True).clip(min=1)
        expected = np.linalg.solve(
            np.eye(25) - 0.3 * transition.T, np.isin(range(25), seed_ids)
        )
        actual = [
            scores_by_host[str(host)][score_col] if str(host) in scores_by_host else 0
            for host in range(25)
        ]
        assert actual == pytest.approx(expected, abs=2e-4)


def test_distrust_propagates_to_linking_hosts_unless_outweighed_by_trust(table):
    cases = [
        ("http://bad.test/", '<a href="http://victim.test/">', "block"),
        ("http://victim.test/", None, "allow"),
        ("http://me@Farm.test:80/", "<A HREF = '//BAD.test/x'>", "block"),
        ("http://farm.test/ok/", "", "allow"),
        ("http://farm.test/other", "", "block"),
        ("http://feeder.test/", "write to boss@farm.test", "block"),
        ("http://good.test/", "<a href=https://news.test>", "allow"),
        ("http://news.test/", "x " * 300_000 + '<a href="http://bad.test/">', "allow"),
        ("http://big-casino.test/", '<a href="/inside">', "block"),
        ("http://occasino.test/", "", "allow"),
    ]
    rules = [
        Rule("block", "bad.test"),
        Rule("allow", "good.test"),
        Rule("allow", "test", "/ok/"),
    ]
    classified_df = filter_pages(
        table(PAGE_SCHEMA, [case[:2] for case in cases]), rules, ["casino"]
    )
    assert_no_python(classified_df)
    assert_rows_equal(
        classified_df.select("url", "verdict"),
        [(url, verdict) for url, _, verdict in cases],
    )


def test_longest_matching_rule_applies_to_edge_case_urls(table):
    cases = [
        (
            "HTTP://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://b.net?/", "b.net", "", None, "allow"),
        ("http://c.net:80/", "c.net:80", "/", None, "allow"),
        ("x?://org/fr/a\nb://c#d", "org", "/fr/a\nb://c", "org/fr/", "allow"),
        ("ftp://ÄB#/", "Äb", "", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    conflicting_columns = {
        name: F.lit("x") for name in ("host", "verdict", "_machine", "trust")
    }
    pages_df = table(PAGE_SCHEMA, [(case[0], None) for case in cases]).withColumns(
        conflicting_columns
    )
    classified_df = filter_pages(pages_df, corpus.URL_RULES)
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )


def test_empty_input_without_rules_returns_no_rows(table):
    assert filter_pages(table(PAGE_SCHEMA, []), []).collect() == []


def test_classifies_every_sample_page(spark, sample_dir):
    classified_pdf = queries.url_verdicts(spark, sample_dir).toPandas()
    assert len(classified_pdf) == corpus.read(spark, sample_dir, "pages").count()
    verdicts_by_rule = (
        classified_pdf.fillna("none").groupby("rule")["verdict"].agg(set).to_dict()
    )
    assert verdicts_by_rule.pop("none") == {"allow", "block"}
    assert verdicts_by_rule == {rule.name: {rule.verdict} for rule in corpus.URL_RULES}
