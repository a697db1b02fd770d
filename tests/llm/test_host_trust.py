"""Tests for URL rules on hand-written cases and trust propagation against a linear solve. All hosts are fictional."""

import random

import numpy as np
import pytest

from ordermill.llm.host_trust import (
    PropagationConfig,
    extract_host_links,
    compute_host_scores,
    classify_urls,
)
from ordermill.llm.queries import URL_RULES, url_verdicts
from tests.compare import assert_rows_equal, collect_records
from tests.llm.corpora import (
    PAGES,
    create_df,
    read_sample_rows,
    with_conflicting_columns,
)

URL_CASES = [
    (
        "https://WWW.Example.ORG/es/1?x",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/17#top",
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://counterexample.org/es/", "counterexample.org", "/es/", "org/", "allow"),
    ("x://org/", "org", "/", "org/", "allow"),
    ("http://a.org?next=http://b.com/de/", "a.org", "", None, "allow"),
    ("http://É.com:80/de/\n", "É.com:80", "/de/\n", None, "allow"),
    (
        "http://big-casino.example.com/fr/",
        "big-casino.example.com",
        "/fr/",
        "com/fr/",
        "allow",
    ),
    ("http://big-casino.example.com/", "big-casino.example.com", "/", None, "block"),
    ("http://roads.example.com/", "roads.example.com", "/", None, "allow"),
    ("file:///de/", "", "/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_page(host, *linked_hosts):
    return (
        1,
        f"http://{host}/",
        "".join(
            f'<a class="x" HREF="https://{linked_host}/path">x</a>'
            for linked_host in linked_hosts
        ),
    )


def test_applies_longest_matching_rule_and_preserves_all_rows(spark):
    rows = [(None, url, None) for url, *_ in URL_CASES] * 2
    classified_df = classify_urls(
        with_conflicting_columns(create_df(spark, PAGES, rows)), URL_RULES
    )
    assert_rows_equal(
        classified_df.drop("page_id", "trust", "distrust"),
        [case[1:] for case in URL_CASES] * 2,
    )
    assert_rows_equal(classify_urls(create_df(spark, PAGES, []), []), [])


def test_extracts_only_cross_host_links(spark):
    html = "<a href=//B.test><a href='/own'><a href='http://a.test/'><a href=mailto:c.test><img src='http://d.test'>"
    assert_rows_equal(
        extract_host_links(
            create_df(spark, PAGES, [(1, "http://a.test", html * 20_000)])
        ),
        [("a.test", "b.test")],
    )


def test_distrust_propagates_backward_and_trust_can_outweigh_it(spark):
    pages = [
        make_page("bad.test", "victim.test"),
        make_page("victim.test"),
        make_page("farm.test", "bad.test"),
        make_page("feeder.test", "farm.test"),
        make_page("news.test", "bad.test"),
        make_page("good.test", "news.test"),
    ]
    seeds_df = spark.createDataFrame(
        [("good.test", True), ("bad.test", False)], "host string, trusted boolean"
    )
    classified_df = classify_urls(create_df(spark, PAGES, pages), [], seeds_df)
    assert_rows_equal(
        classified_df.filter("verdict = 'block'").select("host"),
        [("bad.test",), ("farm.test",), ("feeder.test",)],
    )


def test_small_distrust_contributions_accumulate_at_hub(spark):
    farm_hosts = [f"farm{n}.test" for n in range(1000)]
    pages = [
        make_page("hub.test", *farm_hosts),
        *(make_page(host, "bad.test") for host in farm_hosts),
    ]
    seeds_df = spark.createDataFrame(
        [("bad.test", False)], "host string, trusted boolean"
    )
    hub_df = classify_urls(create_df(spark, PAGES, pages), [], seeds_df).filter(
        "host = 'hub.test'"
    )
    assert_rows_equal(hub_df.select("verdict", "distrust"), [("block", 0.7225)])


def test_distrust_propagates_to_end_of_long_chain(spark):
    links_df = spark.createDataFrame(
        [(str(n + 1), str(n)) for n in range(21)], "host string, linked string"
    )
    seeds_df = spark.createDataFrame([("0", False)], "host string, trusted boolean")
    scores = {
        row["host"]: row["distrust"]
        for row in collect_records(compute_host_scores(links_df, seeds_df))
    }
    assert scores == pytest.approx({str(n): 0.85**n for n in range(22)})


@pytest.mark.parametrize("endless", [{"damping": 1.0}, {"tolerance": 0.0}])
def test_config_requires_max_rounds_when_convergence_is_not_guaranteed(endless):
    with pytest.raises(ValueError, match="max_rounds"):
        PropagationConfig(**endless)
    assert PropagationConfig(max_rounds=5, **endless).max_rounds == 5


def test_scores_match_personalized_pagerank_in_both_directions(spark):
    rng, num_hosts = random.Random(0), 30
    edges = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(60)} | {
        (n, 0) for n in range(1, num_hosts, 2)
    }
    links_df = spark.createDataFrame(
        [tuple(map(str, edge)) for edge in edges], "host string, linked string"
    )
    seeds_df = spark.createDataFrame(
        [("1", True), ("2", True), ("3", False)], "host string, trusted boolean"
    )
    scores = {
        int(row["host"]): row
        for row in collect_records(
            compute_host_scores(
                links_df, seeds_df, PropagationConfig(0.4, tolerance=1e-4)
            )
        )
    }

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for score_col, matrix, seed_hosts in (
        ("trust", adjacency, [1, 2]),
        ("distrust", adjacency.T, [3]),
    ):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - 0.4 * transition_matrix.T,
            np.isin(range(num_hosts), seed_hosts),
        )
        assert [
            scores[n][score_col] if n in scores else 0 for n in range(num_hosts)
        ] == pytest.approx(expected, abs=5e-4)


def test_classifies_all_sample_pages_without_python_udfs(spark, sample, capsys):
    classified_df = url_verdicts(spark, sample)
    urls = {page_id: url for page_id, url, _ in read_sample_rows(sample, PAGES)}
    rows = collect_records(classified_df)
    assert sorted(row["page_id"] for row in rows) == sorted(urls)
    assert all(f"://{row['host']}{row['path']}" in urls[row["page_id"]] for row in rows)
    assert {(row["rule"], row["verdict"]) for row in rows if row["rule"]} <= {
        (r.name, r.verdict) for r in URL_RULES
    }
    classified_df.explain()
    assert "Python" not in capsys.readouterr().out
