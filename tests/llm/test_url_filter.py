"""Tests for URL rules and their propagation to aliases. All URLs and pages are synthetic."""

from __future__ import annotations

from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs, sql, url_filter
from tallyhouse.llm.tables import PAGES
from tallyhouse.sources.tables import local_table
from tests.builders import evaluate_expression, collect_tuples
from tests.comparison import assert_same_rows, collect_spark_rows, query_duckdb
from tests.llm.corpus import sort_nulls_first, with_conflicting_columns


def make_canonical_link_html(target):
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


def run_url_filter(spark, pages, rules=jobs.URL_RULES, redirects=()):
    return url_filter.classify_urls(
        with_conflicting_columns(local_table(spark, pages, PAGES.schema)),
        local_table(spark, rules, url_filter.RULE_COLUMNS),
        local_table(spark, redirects, "url string, target string"),
    )


def test_rules_match_reference_sql_on_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    verdicts_df = jobs.url_verdicts(spark, data_dir)
    actual = collect_spark_rows(verdicts_df.select("page_id", "host", "path", "rule"))
    assert_same_rows(actual, query_duckdb(data_dir, sql.URL_RULE_MATCHES_SQL))
    rule_actions = {(host + path, action) for host, path, action in jobs.URL_RULES}
    assert set(collect_tuples(verdicts_df, "rule", "verdict")) == rule_actions | {
        (None, "allow")
    }


def test_handles_edge_case_urls_and_tied_rules(spark):
    expected = {
        None: ("", "", None, "allow"),
        "a.net/x": ("", "", None, "allow"),
        "http://bare.net": ("bare.net", "", None, "allow"),
        "HTTP://É.NET/A?b#c": ("É.net", "/A", "net/", "block"),
        "http://anet/": ("anet", "/", None, "allow"),
        "http://a.com?u=http://b.net/": ("a.com", "", None, "allow"),
        "http://example.net/en/": ("example.net", "/en/", "example.net/en/", "allow"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://tie.org/x": ("tie.org", "/x", "tie.org/", "allow"),
    }
    rules = [
        *jobs.URL_RULES,
        ("TIE.org", "/", "block"),
        ("tie.org", "/", "allow"),
        (None,) * 3,
    ]
    verdicts_df = run_url_filter(
        spark, [(None, url, None) for url in expected] * 2, rules
    )
    actual = collect_tuples(verdicts_df, "url", "host", "path", "rule", "verdict")
    assert sort_nulls_first(actual) == sort_nulls_first(
        [(url, *fields) for url, fields in expected.items()] * 2
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_blocks_propagate_to_aliases_unless_one_is_allowlisted(spark):
    refresh_html = (
        "x" * 500_000 + "<META content='0; URL=//a.com/1#top' http-equiv=Refresh>"
    )
    cases = [
        (
            "http://a.com/1",
            make_canonical_link_html("https://never-crawled.net/"),
            "block",
        ),
        ("https://a.com:443/1?utm_source=feed", "", "block"),
        ("http://b.com/2", refresh_html, "block"),
        ("http://b.com/c/3", make_canonical_link_html("../2"), "block"),
        ("http://hop.com/0", None, "block"),
        (
            "http://a.com/1?page=2",
            f"<!-- {make_canonical_link_html('/1')} -->",
            "allow",
        ),
        ("http://spam.net/x", make_canonical_link_html("http://mirror.com/"), "block"),
        (
            "http://mirror.com/",
            make_canonical_link_html("http://good.org/fr/"),
            "allow",
        ),
        ("http://good.org/fr/", make_canonical_link_html("http://spam.net/x"), "allow"),
    ]
    redirect_chain = [(f"http://hop.com/{n}", f"/{n + 1}") for n in range(3)]
    redirects = [
        *redirect_chain,
        ("http://hop.com/3", "http://b.com/2"),
        (None, "http://a.com/1?page=2"),
    ]
    pages = [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    verdicts_df = run_url_filter(spark, pages, redirects=redirects)
    actual = sorted(collect_tuples(verdicts_df, "page_id", "verdict", "decided_by"))
    assert [verdict for _, verdict, _ in actual] == [verdict for _, _, verdict in cases]
    assert (actual[4][2], actual[7][2]) == (
        "https://never-crawled.net/",
        "http://good.org/fr/",
    )


def test_resolve_url_matches_urljoin(spark):
    base_url = "http://a.com/b/c/d?q"
    targets = "g ./g g/ /g //g.com/x ?y g?y#s . .. ../g ../../../g https://z.org/ g/../h".split()
    resolved = evaluate_expression(
        spark, url_filter.resolve_url(F.lit(base_url), F.col("value")), targets
    )
    assert resolved == [urljoin(base_url, target) for target in targets]


def test_redirect_extraction_ignores_scripts_comments_and_unrelated_tags(spark):
    cases = {
        "<link href=/a?x=1&amp;y=2 rel='Canonical'>": ["/a?x=1&y=2"],
        '<link rel="stylesheet" href="/a"><meta http-equiv="refresh" content="5">': [],
        f"<script>'{make_canonical_link_html('/a')}'</script>{make_canonical_link_html('/b')}<!-- {make_canonical_link_html('/c')}": [
            "/b"
        ],
    }
    actual = evaluate_expression(
        spark, url_filter.extract_redirect_targets(F.col("value")), list(cases)
    )
    assert actual == list(cases.values())


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, [], rules=[]).isEmpty()
