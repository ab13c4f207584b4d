"""Test URL rules against hand-computed results and trust propagation against matrix powers. All hosts are fictitious."""

import random

import numpy as np
import pytest

from costloom.llm.queries import URL_RULES
from costloom.llm.url_filter import (
    SLICE_LINKS,
    extract_host_links,
    classify_urls,
    propagate_trust,
)
from tests.comparison import assert_same_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_links_html(*hosts: str) -> str:
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    expected = {
        "https://WWW.Example.NET/en/a?x=/de/#b": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.com/de/"
        + "x"
        * 100_000: ("example.com", "/de/" + "x" * 100_000, "example.com/de/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://casino.org/fr/a://b": ("casino.org", "/fr/a://b", "org/fr/", "allow"),
        "http://casino.org#/fr/": ("casino.org", "", None, "block"),
        "://ROADS.É.test?q": ("roads.É.test", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(
        [(None, url, None) for url in expected] * 2, PAGE_SCHEMA
    )
    result = classify_urls(
        pages.selectExpr("*", "1 AS host", "2 AS verdict", "3 AS trust"), URL_RULES
    )
    assert_same_rows(
        result.select("host", "path", "rule", "verdict").collect(),
        list(expected.values()) * 2,
    )


def test_extracts_distinct_cross_host_links(spark):
    html = (
        "<a " * 50_000
        + "<A HREF=//B.test>b</A><a href='/own'></a><img src='http://c.test'><a data-href=//d.test>"
    )
    rows = [
        (1, "http://a.test/", html + make_links_html("a.test", "b.test", "e.test")),
        (2, None, make_links_html("f.test")),
    ]
    assert sorted(
        extract_host_links(spark.createDataFrame(rows * 2, PAGE_SCHEMA)).collect()
    ) == [
        ("a.test", "b.test"),
        ("a.test", "e.test"),
    ]


@pytest.mark.parametrize(
    "slice_links", [SLICE_LINKS, 2], ids=["whole hubs", "sliced hubs"]
)
def test_propagation_matches_personalized_pagerank_in_both_directions(
    spark, slice_links
):
    rng = random.Random(0)
    edges = {
        (rng.choice([0, rng.randrange(30)]), rng.randrange(30)) for _ in range(120)
    }
    adjacency = np.zeros((30, 30))
    adjacency[tuple(np.array(list(edges)).T)] = 1

    def compute_pagerank(matrix, seeds):
        damped_transition = (
            0.85 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        )
        return sum(
            0.15 * np.linalg.matrix_power(damped_transition, power)[seeds].sum(axis=0)
            for power in range(5)
        )

    scores = propagate_trust(
        spark.createDataFrame(
            [(str(src), str(dst)) for src, dst in edges], "origin string, target string"
        ),
        spark.createDataFrame(
            [("0", True), ("1", True), ("2", False)], "host string, trusted boolean"
        ),
        steps=4,
        slice_links=slice_links,
    )
    actual = np.zeros((2, 30))
    for row in scores.collect():
        actual[:, int(row.host)] = row.trust, row.distrust
    assert actual == pytest.approx(
        np.array(
            [compute_pagerank(adjacency, [0, 1]), compute_pagerank(adjacency.T, [2])]
        ),
        abs=1e-9,
    )


def test_blocking_propagates_to_linking_hosts_unless_trusted(spark):
    outlinks = {
        "farm.test": ["bad.net"],
        "feeder.test": ["farm.test"],
        "library.org": ["news.test"],
        "news.test": ["bad.net"],
        "bad.net": ["victim.test"],
        "victim.test": [],
    }
    pages = spark.createDataFrame(
        [
            (1, f"http://{host}/", make_links_html(*targets))
            for host, targets in outlinks.items()
        ],
        PAGE_SCHEMA,
    )
    blocked_rows = classify_urls(pages, URL_RULES).filter("verdict = 'block'").collect()
    assert {row.host: row.rule for row in blocked_rows} == {
        "farm.test": None,
        "feeder.test": None,
        "bad.net": "net/",
    }


def test_empty_table_and_no_rules(spark):
    assert classify_urls(spark.createDataFrame([], PAGE_SCHEMA), []).collect() == []
