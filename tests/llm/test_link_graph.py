import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from duebook.llm.link_graph import (
    PropagationConfig,
    build_host_graph,
    compute_trust_scores,
    classify_urls,
)
from duebook.llm.queries import url_verdicts
from duebook.llm.recipe import URL_RULES
from tests.llm.support import read_sample_rows
from tests.support import make_df, collect_rows

# All URLs and pages in this module are synthetic.
PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
URL_RULE_CASES = [
    (
        "http://A.Example.NET/en/x?q",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://example.net?u=http://b/c", "example.net", "", None, "allow"),
    ("https://internet/", "internet", "/", None, "allow"),
    (
        "x://É.example.com/de/\n1#top",
        "É.example.com",
        "/de/\n1",
        "example.com/de/",
        "block",
    ),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("://org/fr/", "org", "/fr/", "org/fr/", "allow"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_links_html(*urls: str) -> str:
    return "".join(f'<a href="{url}">link</a>' for url in urls)


def test_longest_matching_rule_applies_to_edge_case_and_duplicate_urls(spark):
    rows = [(n, url, None) for n, (url, *_) in enumerate(URL_RULE_CASES)]
    pages_df = make_df(spark, PAGE_SCHEMA, rows * 2).withColumns(
        {"host": lit(1), "verdict": lit(2)}
    )
    actual = collect_rows(classify_urls(pages_df, URL_RULES).drop("trust", "distrust"))
    assert actual == [
        (n, *expected) for n, expected in enumerate(URL_RULE_CASES) for _ in range(2)
    ]


def test_host_graph_includes_only_followable_external_links(spark):
    html = f"""<a href="/local"><a href="http://a.example/self"><A class=x HREF=//B.example/1>
        <a href='https://b.example'><a rel="nofollow" href="http://c.example">
        <!-- <a href="http://d.example"> --><script>'<a href="http://e.example">'</script>
        <img src="http://f.example"><a data-href="http://g.example"><a href="mailto:x@h.example">
        {"<p>filler " * 200_000}<a\nhref = "http://last.example/">"""
    edges_df = build_host_graph(
        make_df(spark, PAGE_SCHEMA, [(1, "http://a.example/", html), (2, None, html)])
    )
    assert collect_rows(edges_df, "origin", "host", "urls") == [
        ("a.example", "b.example", 2),
        ("a.example", "last.example", 1),
    ]


def test_scores_match_exact_personalised_pagerank(spark):
    rng, num_hosts = random.Random(1), 30
    edges = {
        (rng.randrange(num_hosts - 4), rng.randrange(num_hosts)) for _ in range(70)
    }
    edges = sorted(
        (src, dst) for src, dst in edges | {(n, 0) for n in range(12)} if src != dst
    )

    def solve_pagerank(edge_list: list, seeds: list) -> np.ndarray:
        restart = np.isin(range(num_hosts), seeds) / len(seeds)
        transitions = np.zeros((num_hosts, num_hosts))
        transitions[tuple(zip(*edge_list))] = 1
        transitions[~transitions.any(axis=1)] = restart
        transitions /= transitions.sum(axis=1, keepdims=True)
        return np.linalg.solve(
            np.eye(num_hosts) - 0.5 * transitions.T, 0.5 * restart
        ) * len(seeds)

    edge_rows = [(str(origin), str(host)) for origin, host in edges]
    edges_df = make_df(spark, {"origin": "string", "host": "string"}, edge_rows)
    seed_rows = [
        ("1", "allow"),
        ("2", "allow"),
        ("2", "allow"),
        ("0", "block"),
        (None, "block"),
    ]
    seeds_df = make_df(spark, {"host": "string", "verdict": "string"}, seed_rows)
    actual = np.zeros((num_hosts, 2))
    for host, *scores in compute_trust_scores(
        edges_df, seeds_df, PropagationConfig(0.5, tolerance=1e-3)
    ).collect():
        actual[int(host)] = scores
    assert actual[:, 0] == pytest.approx(solve_pagerank(edges, [1, 2]), abs=2e-3)
    assert actual[:, 1] == pytest.approx(
        solve_pagerank([edge[::-1] for edge in edges], [0]), abs=2e-3
    )


def test_distrust_propagates_backward_and_blocks_low_trust_hosts(spark):
    pages = {
        "http://farm.example/": (
            make_links_html("http://bad.example.net/buy"),
            "block",
        ),
        "http://feeder.example/": (make_links_html("http://farm.example/"), "block"),
        "http://example.org/fr/": (make_links_html("http://news.example/"), "allow"),
        "http://news.example/": (
            make_links_html("http://bad.example.net/buy"),
            "allow",
        ),
        "http://worse.example.net/": (
            make_links_html("http://victim.example/"),
            "block",
        ),
        "http://victim.example/": (None, "allow"),
        "http://example.com/de/1": (None, "block"),
        "http://example.com/en/1": (None, "allow"),
    }
    rows = [(n, url, html) for n, (url, (html, _)) in enumerate(pages.items())]
    result_df = classify_urls(make_df(spark, PAGE_SCHEMA, rows), URL_RULES)
    assert dict(collect_rows(result_df, "url", "verdict")) == {
        url: v for url, (_, v) in pages.items()
    }


def test_isolated_seeds_do_not_stop_propagation_early(spark):
    rows = [(n, f"http://idle{n}.example.net/", None) for n in range(2, 502)]
    rows.append((0, "http://feeder.example/", make_links_html("http://farm.example/")))
    rows.append(
        (1, "http://farm.example/", make_links_html("http://bad.example.net/buy"))
    )
    feeder_row = (
        classify_urls(make_df(spark, PAGE_SCHEMA, rows), URL_RULES)
        .filter("page_id = 0")
        .first()
    )
    expected_distrust = 0.85**2 * 501 / (501 + 0.85 + 0.85**2)
    assert (feeder_row.verdict, feeder_row.distrust) == (
        "block",
        pytest.approx(expected_distrust),
    )


def test_config_rejects_zero_min_distrust():
    with pytest.raises(ValueError, match="min_distrust"):
        PropagationConfig(min_distrust=0)


def test_handles_empty_input_and_empty_rules(spark):
    assert classify_urls(make_df(spark, PAGE_SCHEMA, []), URL_RULES).collect() == []
    result_df = classify_urls(
        make_df(spark, PAGE_SCHEMA, [(None, "http://example.net/", "")]), []
    )
    assert collect_rows(result_df, "page_id", "rule", "verdict") == [
        (None, None, "allow")
    ]


def test_classifies_every_sample_page(spark, sample_dir):
    actual = url_verdicts(spark, sample_dir).collect()
    assert len(actual) == len(read_sample_rows(sample_dir, "pages"))
    assert {(row.verdict, row.rule) for row in actual if row.rule} == set(URL_RULES)
