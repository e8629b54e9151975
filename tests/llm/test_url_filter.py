"""Tests for URL filter rules and learned path templates. All URLs are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from linkloom.llm import queries
from linkloom.llm.url_filter import Rule, TreeSettings, classify_urls
from tests.llm.brute_force import ascii_lower
from tests.llm.made_up import with_clashing_columns
from tests.support import collect_multiset, executed_plan, frame, collect_tuples

PAGES_SCHEMA = "page_id long, url string, spam boolean"


def reference_verdict(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in queries.URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule.verdict if rule else "allow"


def run_url_filter(spark, labelled_urls, rules=()):
    pages = frame(
        spark,
        [(page_id, *row) for page_id, row in enumerate(labelled_urls)],
        PAGES_SCHEMA,
    )
    result = classify_urls(
        with_clashing_columns(pages), col("spam"), rules, TreeSettings(max_depth=3)
    )
    return {row.host + row.path: row for row in result.collect()}


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_url_parsing_and_verdicts_match_reference(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "x://NET/É?a#b",
    ]
    urls += ["http://planet/", "http://ÉX.Example.NET/en/1", "http://example.net/EN/"]
    urls += [
        "http://badexample.com/de/",
        "http://a.example.com/de/?u=http://org/fr/",
        "h://org/fr",
    ]
    urls += ["http://u@example.net:80/en/", "http://a.net#/en/", "a?b://org/fr/"]
    urls += ["http://a.org/fr/\n" + "x/" * 50_000]
    rows = [(page_id, url, None) for page_id, url in enumerate(urls)] + [
        (None, urls[5], None)
    ] * 2
    pages = with_clashing_columns(frame(spark, rows, PAGES_SCHEMA))
    result = classify_urls(
        pages, col("spam"), queries.URL_RULES, TreeSettings(max_depth=2)
    )
    expected = Counter((page_id, *reference_verdict(url)) for page_id, url, _ in rows)
    assert collect_multiset(result.drop("template", "purity")) == expected


def test_blocks_templates_with_high_spam_rate(spark):
    pages = [(f"http://a.io/ads/{i}", True if i < 20 else None) for i in range(30)]
    pages += [(f"http://a.io/news/{i}", i % 10 == 0) for i in range(200)]
    pages += [(f"http://b.io/ads/{i}", False) for i in range(30)]
    pages += [(f"http://a.io/user/{'u' * i}/spam", i > 1 or None) for i in range(1, 12)]
    # One spam label is too little evidence to block a branch, but eight such branches pooled suffice.
    for tag_length in range(1, 9):
        pages += [
            (f"http://c.io/{'t' * tag_length}/{i}", i == 0 or None) for i in range(3)
        ]
    pages += [(f"http://c.io/about/{i}", None) for i in range(3)]
    pages += [(f"http://d.io/once/{i}", i == 0 or None) for i in range(3)]
    result = run_url_filter(spark, pages, [Rule("allow", "a.io", "/ads/7")])
    outcomes = {url: (row.template, row.verdict) for url, row in result.items()}
    assert outcomes["a.io/ads/25"] == ("a.io/ads/{id}", "block")
    assert outcomes["a.io/ads/7"] == ("a.io/ads/{id}", "allow")
    assert outcomes["a.io/news/10"] == ("a.io/news/{id}", "allow")
    assert outcomes["b.io/ads/25"] == ("b.io/ads/{id}", "allow")
    assert outcomes["a.io/user/u/spam"] == ("a.io/user/*/spam", "block")
    assert outcomes["c.io/tt/2"] == ("c.io/*/{id}", "block")
    assert outcomes["c.io/about/2"] == ("c.io/about/{id}", "allow")
    assert outcomes["d.io/once/0"] == ("d.io/once/{id}", "allow")
    spam_rate = 59 / 269
    assert result["a.io/ads/25"].purity == pytest.approx((20 + 2 * spam_rate) / 22)


@pytest.mark.parametrize("depth", [6, 2_000])
def test_branches_with_enough_support_expand_to_any_depth(spark, depth):
    prefix = "a.io" + "/x" * depth
    pages = [(f"http://{prefix}/spam/{i}", True) for i in range(20)]
    pages += [(f"http://{prefix}/news/{i}", False) for i in range(20)]
    pages += [
        (f"http://{prefix}/tag/{tag}/{i}", True) for tag in "uv" for i in range(5)
    ]
    pages += [(f"http://{prefix}/rare/y/z", None), ("http://b.io" + "/x" * depth, None)]
    outcomes = {
        url: (row.template, row.verdict)
        for url, row in run_url_filter(spark, pages).items()
    }
    assert outcomes[f"{prefix}/spam/1"] == (prefix + "/spam/{id}", "block")
    assert outcomes[f"{prefix}/news/1"] == (prefix + "/news/{id}", "allow")
    assert outcomes[f"{prefix}/tag/u/1"] == (prefix + "/tag/*/{id}", "block")
    assert outcomes[f"{prefix}/rare/y/z"] == (prefix + "/*/**", "allow")
    assert outcomes["b.io" + "/x" * depth] == ("b.io/*/*/*/**", "allow")


def test_block_rule_takes_precedence_among_equal_length_rules(spark):
    rules = [Rule("allow", "a.io", "/"), Rule("block", "io", "/x/")]
    assert (
        run_url_filter(spark, [("http://a.io/x/", None)], rules)["a.io/x/"].rule
        == "io/x/"
    )


def test_empty_input_returns_no_verdicts(spark):
    assert run_url_filter(spark, []) == {}


def test_sample_pages_are_classified_without_python_udfs(
    spark, sample_dir, sample_rows
):
    result = queries.url_verdicts(spark, sample_dir)
    expected = {
        page: reference_verdict(url)
        for page, url in sample_rows("pages", "page_id", "url")
    }
    rows = collect_tuples(result)
    assert {row[0]: row[1:4] for row in rows} == {
        page: row[:3] for page, row in expected.items()
    }
    assert all(
        verdict == expected[page][3] for page, _, _, rule, verdict, *_ in rows if rule
    )
    assert len(rows) == len(expected) and not re.search(
        "Python|Arrow", executed_plan(result)
    )
