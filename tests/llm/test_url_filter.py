"""Tests for URL filtering. All URLs and pages are synthetic."""

from urllib.parse import urljoin

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length, lit

from gridflow.llm.queries import URL_RULES
from gridflow.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from gridflow.llm.urls import normalize_url, extract_alias_links, resolve_link
from tests.llm.support import with_conflicting_columns
from tests.support import collect_multiset, evaluate_column_function, collect_tuples

PAGE_SCHEMA = "page_id long, url string, html string"


def canonical(url: str) -> str:
    return f'<head><link rel="canonical" href="{url}"></head>'


@pytest.fixture
def rules(spark):
    return create_rule_table(
        spark,
        [
            (BLOCK, "bad.example", ""),
            (ALLOW, "good.example", "/"),
            (BLOCK, "good.example", "/"),
        ],
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/EN/12": ("example.org", "/EN/12", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org?to=/es/": ("example.org", "", None, ALLOW),
        "http://com/de/": ("com", "/de/", "com/de/", BLOCK),
        "http://telecom/de/": ("telecom", "/de/", None, ALLOW),
        "x://É.com/de?u=http://b.com/de/": ("É.com", "/de", None, ALLOW),
    }
    pages_df = spark.createDataFrame(
        [(page_id, url, None) for page_id, url in enumerate(cases)], PAGE_SCHEMA
    )
    classified_df = classify_urls(
        pages_df, create_rule_table(spark, URL_RULES)
    ).orderBy("page_id")
    assert collect_tuples(classified_df, "host", "path", "rule", "verdict") == list(
        cases.values()
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, rules):
    pages = [
        (0, "https://mirror.example/a?utm_source=x", canonical("//hop.example/0")),
        (
            1,
            "https://short.example/1",
            "<META content='0; URL=http://www.mirror.example/a/' http-equiv=Refresh>",
        ),
        (2, "https://good.example/a", canonical("https://hop.example/7")),
        (3, "https://target.example/", None),
        (4, "https://mirror.example/b", canonical("https://good.example/b")),
        (
            5,
            "https://mirror.example/c",
            f"<!-- {canonical('https://bad.example/')} --><a href='https://bad.example/'>",
        ),
    ]
    hops = [(f"https://hop.example/{i}", str(i + 1)) for i in range(20)]
    final_hops = [
        ("https://hop.example/20", "https://x.bad.example/"),
        ("http://x.bad.example", "https://target.example"),
    ]
    redirects_df = spark.createDataFrame(
        [*hops, *final_hops, (None, "https://mirror.example/c")],
        "url string, location string",
    )
    classified_df = classify_urls(
        spark.createDataFrame(pages, PAGE_SCHEMA), rules, redirects_df
    ).orderBy("page_id")
    assert collect_tuples(
        classified_df, "verdict", "rule", "alias_rule", "alias_group"
    ) == [
        (BLOCK, None, "bad.example", "good.example/a"),
        (BLOCK, None, "bad.example", "good.example/a"),
        (ALLOW, "good.example/", None, "good.example/a"),
        (BLOCK, None, "bad.example", "good.example/a"),
        (ALLOW, None, None, "good.example/b"),
        (ALLOW, None, None, "mirror.example/c"),
    ]


def test_link_resolution_matches_urljoin(spark):
    base_url = "https://site.example/a/b/c?q=1"
    links = [
        "d",
        "./d/",
        "../d?x=../1",
        "../../../d",
        "/d#part",
        "?p=2",
        "#top",
        "//o.example/e",
        "http://o.example",
    ]
    actual = evaluate_column_function(
        spark,
        lambda link: normalize_url(resolve_link(col(link), lit(base_url))),
        links,
        pa.string(),
    )
    absolute_urls = [urljoin(base_url, link) for link in links]
    assert actual == evaluate_column_function(
        spark, lambda url: normalize_url(col(url)), absolute_urls, pa.string()
    )


def test_extracts_alias_links_only_from_valid_tags(spark):
    pages = [
        "<link rel=stylesheet href=s.css><link href='/a?x=1&amp;y=2'\nREL=canonical>",
        f"<script>write('{canonical('/a')}')</script><p>canonical refresh</p><meta http-equiv=refresh content=30>",
        "<link " * 50_000 + "<!--" * 50_000 + "canonical",
    ]
    assert evaluate_column_function(
        spark, lambda html: extract_alias_links(col(html)), pages, pa.string()
    ) == [["/a?x=1&y=2"], [], []]


def test_handles_edge_cases_and_empty_input(spark, rules):
    blocked_link_html = canonical("http://bad.example")
    rows = [
        (1, None, blocked_link_html),
        (2, "bad.example/", blocked_link_html),
        (3, "", ""),
        *[(None, "ftp://bad.example", None)] * 2,
    ]
    rows += [
        (4, "http://" + "a." * 50_000 + "example/", " " * 1_000_000 + blocked_link_html)
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA)
    ).withColumn("host", lit("good.example"))
    edge_case_rules_df = rules.union(rules).union(
        create_rule_table(spark, [(None, "example", ""), (BLOCK, "", None)])
    )
    assert collect_multiset(
        classify_urls(pages_df, edge_case_rules_df),
        "page_id",
        length("host"),
        "path",
        "verdict",
    ) == {
        (1, 0, "", ALLOW): 1,
        (2, 0, "", ALLOW): 1,
        (3, 0, "", ALLOW): 1,
        (None, 11, "", BLOCK): 2,
        (4, 100_007, "/", BLOCK): 1,
    }
    assert classify_urls(pages_df.limit(0), rules).isEmpty()
    assert collect_multiset(
        classify_urls(pages_df, create_rule_table(spark, [])), "verdict"
    ) == {(ALLOW,): len(rows)}
