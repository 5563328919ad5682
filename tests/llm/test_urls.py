"""Test URL filtering rules and trust/distrust score propagation. All hosts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.urls import PropagationConfig, filter_urls, propagate_scores
from tests.helpers import collect_by_key, data_dir, make_df
from tests.llm.corpus import sample, with_conflicting_columns

RULE_SCHEMA = "host string, path string, verdict string"


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.NET/en/A?x=/de/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://org/fr/?to=http://a.net/": ("org", "/fr/", "org/fr/", "allow"),
        "http://Étoile.internet/": ("Étoile.internet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://bare.net?/": ("bare.net", "", None, "allow"),
        f"http://{'a.' * 20_000}net/\n": (
            f"{'a.' * 20_000}net",
            "/\n",
            "net/",
            "block",
        ),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = pages(spark, [(None, url, None) for url in cases] * 2)
    verdicts_df = filter_urls(
        pages_df, spark.sql(queries.URL_RULES), PropagationConfig(hops=1)
    )
    assert Counter(row[1:5] for row in verdicts_df.collect()) == Counter(
        [*cases.values()] * 2
    )


def test_distrust_propagates_backward_and_trust_forward(spark):
    html_by_host = {
        "good.test": "<a href='https://friend.test/a'> <a href=//watchdog.test>",
        "friend.test": '<a href="/local">',
        "watchdog.test": '<a href="http://scam.bad.test/">',
        "spam.bad.test": '<a href="http://victim.test/">',
        "victim.test": "",
        "farm.test": "x" * 2_000_000 + '<A HREF = "HTTP://Spam.Bad.Test/buy">',
        "feeder.test": "&copy; 2020 farm.test.",
        "tie.test": None,
    }
    rules = [
        ("good.test", "/", "allow"),
        ("bad.test", "/", "block"),
        (None, None, None),
    ]
    rules += [("tie.test", "/", verdict) for verdict in ("allow", "block", "allow")]
    pages_df = pages(
        spark,
        [
            (n, f"https://{host}/", html)
            for n, (host, html) in enumerate(html_by_host.items())
        ],
    )
    verdicts_df = filter_urls(
        pages_df,
        make_df(spark, RULE_SCHEMA, rules),
        PropagationConfig(hops=3, domain_ties=0),
    )
    assert collect_by_key(verdicts_df, "host", "verdict", "trust", "distrust") == {
        "good.test": ("allow", 1, 0.28125),
        "friend.test": ("allow", 0.75, 0),
        "watchdog.test": ("allow", 0.75, 0.75),
        "spam.bad.test": ("block", 0, 1),
        "victim.test": ("allow", 0, 0),
        "farm.test": ("block", 0, 0.75),
        "feeder.test": ("block", 0, 0.5625),
        "tie.test": ("block", 0, 1),
    }


def test_distrust_propagates_to_sibling_subdomains_but_not_across_top_level_domain(
    spark,
):
    hosts = [
        "old.shady.test",
        "new.shady.test",
        "other.test",
        "www.other.test",
        "1.2.3.4",
        "9.2.3.4",
    ]
    rules_df = make_df(
        spark,
        RULE_SCHEMA,
        [("old.shady.test", "/", "block"), ("1.2.3.4", "/", "block")],
    )
    pages_df = pages(
        spark, [(n, f"http://{host}/", "") for n, host in enumerate(hosts)]
    )
    actual = collect_by_key(
        filter_urls(pages_df, rules_df, PropagationConfig(hops=2, min_distrust=0.25)),
        "host",
        "verdict",
        "distrust",
    )
    assert [actual[host] for host in hosts] == [
        ("block", 1.28125),
        ("block", 0.28125),
        ("allow", 0),
        ("allow", 0),
        ("block", 1),
        ("allow", 0),
    ]


def test_hub_graph_scores_match_exact_pagerank(spark):
    rng = random.Random(1)
    weights = np.zeros((40, 40))
    for _ in range(150):
        weights[rng.randrange(1, 40), rng.choice([0, rng.randrange(40)])] += 1
    links = [(str(a), str(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    seeds = make_df(
        spark,
        "host string, trust double, distrust double",
        [("5", 1.0, 0.0), ("0", 0.0, 1.0)],
    )
    scores = propagate_scores(
        make_df(spark, "host string, target string, pages int", links),
        seeds,
        PropagationConfig(0.25, 8),
    )
    actual = collect_by_key(scores, "host", "trust", "distrust")
    for score_index, (matrix, seed) in enumerate([(weights, 5), (weights.T, 0)]):
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(np.eye(40) - 0.25 * transitions.T, np.eye(40)[seed])
        assert [
            actual.get(str(n), (0, 0))[score_index] for n in range(40)
        ] == pytest.approx(expected, abs=1e-5)


def test_verdicts_match_dense_solve_blocking_link_farms_but_not_trusted_hosts(
    spark, tmp_path
):
    links = {f"small{n}.test": ["spam.net"] for n in range(2)} | {
        f"large{n}.test": ["scam.net"] for n in range(200)
    }
    links |= {
        "good.org": ["watchdog.test"],
        "watchdog.test": ["scam.net"],
        "spam.net": [],
        "scam.net": [],
    }
    rng = random.Random(3)
    links |= {
        f"other{n}.test": rng.sample([*links, *["good.org"] * 300], 3)
        for n in range(40)
    }
    rows = [
        (
            0,
            f"http://{host}/fr/",
            "".join(f"<a href=//{target}>" for target in links[host]),
        )
        for host in links
    ]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    actual = collect_by_key(
        queries.url_verdicts(spark, str(tmp_path)).filter("rule IS NULL"),
        "host",
        "verdict",
    )

    def solve_scores(matrix, seed_suffix):
        seed_scores = np.array([host.endswith(seed_suffix) for host in links], float)
        degrees = matrix.sum(axis=1)
        transitions = 0.75 * (matrix / np.maximum(degrees, 1)[:, None]).T
        propagated = (
            np.linalg.solve(np.eye(len(links)) - transitions, seed_scores * degrees)
            - seed_scores * degrees
        )
        return seed_scores + propagated / np.maximum(matrix.sum(axis=0), 1)

    weights = np.array(
        [[target in targets for target in links] for targets in links.values()], float
    )
    blocked = solve_scores(weights.T, ".net") >= np.maximum(
        0.5, 3 * solve_scores(weights, ".org")
    )
    assert actual == {
        host: "block" if is_blocked else "allow"
        for host, is_blocked in zip(links, blocked)
        if host.endswith(".test")
    }
    assert (
        actual["small0.test"] == actual["large0.test"] == "block"
        and actual["watchdog.test"] == "allow"
    )


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        filter_urls(
            pages(spark, []), make_df(spark, RULE_SCHEMA, []), PropagationConfig(hops=1)
        ).count()
        == 0
    )


def test_sample_pages_use_matching_rule_or_fall_back_to_host_verdict(spark):
    rules = {
        "example.com/de/": "block",
        "example.net/en/": "allow",
        "org/fr/": "allow",
        "net/": "block",
    }
    actual = collect_by_key(
        queries.url_verdicts(spark, data_dir("sf0.01")),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    host_verdicts = {}
    for page in sample("pages"):
        host, path, rule, verdict = actual.pop(page["page_id"])
        assert host + path == page["url"].split("://")[1].split("?")[0].split("#")[0]
        assert rule == next((name for name in rules if f".{name}" in host + path), None)
        assert verdict == (
            rules[rule] if rule else host_verdicts.setdefault(host, verdict)
        )
    assert not actual
