"""Test URL rule matching and propagation to aliases, using hand-computed cases with synthetic URLs."""

from collections import Counter

from gaugewell.llm.queries import URL_RULES
from gaugewell.llm.url_filters import (
    ALLOW,
    BLOCK,
    extract_declared_links,
    apply_url_rules,
    build_rule_table,
)
from tests.llm.texts import make_df

PAGE_SCHEMA = "page_id bigint, url string, html string"
LINK_SCHEMA = "source string, target string"


def run_url_filters(spark, urls, rules=URL_RULES, links=()) -> list:
    pages = make_df(spark, enumerate(urls), PAGE_SCHEMA)
    return (
        apply_url_rules(
            pages, build_rule_table(spark, rules), make_df(spark, links, LINK_SCHEMA)
        )
        .orderBy("page_id")
        .collect()
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://Blog.EXAMPLE.org/es/1?x=/y#z": (
            "blog.example.org",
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
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org?next=/es/": ("example.org", "", None, ALLOW),
        "a://com/de/b://c\n": ("com", "/de/b://c\n", "com/de/", BLOCK),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, ALLOW),
        f"http://{'a.' * 20_000}com/fr/": (
            f"{'a.' * 20_000}com",
            "/fr/",
            "com/fr/",
            ALLOW,
        ),
        "http://tie.net/x": ("tie.net", "/x", "tie.net", ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    edge_case_rules = [
        (BLOCK, "tie.net", None),
        (ALLOW, "TIE.net", ""),
        (BLOCK, None, ""),
        (BLOCK, "", ""),
        ("", "org", ""),
    ]
    verdicts = run_url_filters(spark, cases, [*URL_RULES, *edge_case_rules])
    assert [(row.host, row.path, row.rule, row.verdict) for row in verdicts] == list(
        cases.values()
    )


def test_blocks_propagate_to_aliases_unless_one_is_explicitly_allowed(spark):
    chain = [(f"http://hop.net/{n}", f"https://hop.net/{n + 1}#top") for n in range(20)]
    links = [
        *chain,
        ("http://hop.net/20", "http://spam.com/de/1"),
        ("http://spam.com/de/1", "http://hop.net/5"),
        ("http://both.net/", "http://spam.com/de/2"),
        ("http://spam.com/de/2", "http://good.org/"),
        (None, "http://spam.com/de/1"),
        ("no url", "http://spam.com/de/1"),
    ]
    cases = {
        "http://hop.net/0": (BLOCK, "com/de/"),
        "https://www.hop.net/7/index.html?utm_source=feed&ref=x": (BLOCK, "com/de/"),
        "http://hop.net/7?page=2": (ALLOW, None),
        "http://both.net/": (ALLOW, "org/"),
        "http://good.org/": (ALLOW, None),
        "http://spam.com/de/2": (BLOCK, None),
        None: (ALLOW, None),
    }
    assert [
        (row.verdict, row.alias_rule)
        for row in run_url_filters(spark, cases, links=links)
    ] == list(cases.values())


def test_extracts_canonical_and_meta_refresh_links(spark):
    cases = {
        '<LINK href="http://a.com/x?p=1&amp;q=2" REL=canonical>': "http://a.com/x?p=1&q=2",
        "<link rel='canonical'\n href='//b.com/y'/>": "https://b.com/y",
        "<link rel=canonical href=/root>": "https://site.net/root",
        '<meta http-equiv="Refresh" content="0; URL=./next">': "https://site.net/dir/next",
        '<link rel="stylesheet" href="a.css"><link rel="canonical" href="mailto:x">': None,
        '<!-- <link rel=canonical href=/no> --><script>"<link rel=canonical href=/no>"</script>': None,
        "<link " * 50_000: None,
        None: None,
    }
    pages = make_df(
        spark, [(1, "https://site.net/dir/page?q", html) for html in cases], PAGE_SCHEMA
    )
    assert [row.target for row in extract_declared_links(pages).dropna().collect()] == [
        *filter(None, cases.values())
    ]


def test_preserves_row_counts_for_duplicate_rows_and_empty_input(spark):
    rows = [(1, "http://a.com/de/", None)] * 2 + [(None, "http://a.com/de/", None)]
    pages = make_df(spark, rows, PAGE_SCHEMA)
    empty_pages = make_df(spark, [], PAGE_SCHEMA)
    verdicts = apply_url_rules(
        pages, build_rule_table(spark, []), extract_declared_links(pages)
    )
    assert Counter((row.page_id, row.verdict) for row in verdicts.collect()) == {
        (1, ALLOW): 2,
        (None, ALLOW): 1,
    }
    assert apply_url_rules(
        empty_pages,
        build_rule_table(spark, URL_RULES),
        extract_declared_links(empty_pages),
    ).isEmpty()
