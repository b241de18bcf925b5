"""Tests for URL filtering. All URLs and pages are synthetic."""

import re
from collections import Counter

import pyarrow as pa

from reeltally.llm.queries import URL_RULES, url_verdicts
from reeltally.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    extract_page_aliases,
)
from tests.llm import samples
from tests.llm.support import collect_multiset, read_table_rows
from tests.support import collect_tuples

COLUMNS = ("page_id", "host", "path", "rule", "verdict")
BLOCKED = "http://example.com/en/bad"
ALLOWED = "http://www.example.com/en/good"


def make_pages(spark, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return samples.with_conflicting_columns(spark.createDataFrame(table))


def make_canonical_link(url):
    return f'<link rel="canonical" href="{url}">'


def reference_url_verdict(page_id, url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    host_rules = (rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}"))
    matches = [
        (rule.host + rule.path, rule.verdict)
        for rule in host_rules
        if path.startswith(rule.path)
    ]
    return (
        page_id,
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, ALLOW)),
    )


def test_query_applies_longest_matching_rule(spark, small_dir):
    pages = read_table_rows(small_dir, "pages")
    expected = Counter(
        reference_url_verdict(page["page_id"], page["url"]) for page in pages
    )
    assert collect_multiset(url_verdicts(spark, small_dir), *COLUMNS) == expected


def test_handles_edge_case_urls(spark):
    cases = {
        None: ("", "", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "http://example.com": ("example.com", "", None, ALLOW),
        "http://com/": ("com", "/", "com/", ALLOW),
        "HTTP://É.Example.COM/en/A?b#c": (
            "É.example.com",
            "/en/A",
            "example.com/en/",
            BLOCK,
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, ALLOW),
        "http://a.org?u=http://b.net/es/": ("a.org", "", None, ALLOW),
        "://a.net/fr/\n"
        + "x" * 100_000: ("a.net", "/fr/\n" + "x" * 100_000, "net/fr/", BLOCK),
    }
    rows = [(None, url, html) for url in cases for html in (None, "<!--" * 50_000)]
    actual = collect_multiset(
        classify_urls(make_pages(spark, rows), URL_RULES), *COLUMNS
    )
    assert actual == Counter(2 * [(None, *expected) for expected in cases.values()])
    assert classify_urls(make_pages(spark, []), []).isEmpty()


def test_extracts_links_from_tags_but_not_comments_or_scripts(spark):
    html = f"""<LINK href='../b?x=1&amp;y=2' REL="alternate canonical"/><link rel=icon href=i>
        <meta content="0; URL='//other.org/c'" http-equiv=Refresh>
        <meta http-equiv="refresh" content="30"><link rel=canonical href="http://[">
        <!-- {make_canonical_link("/no")} --><script>'{make_canonical_link("/no")}'</script>"""
    aliases = extract_page_aliases(
        make_pages(spark, [(1, "https://a.org/x/y/z", html), (2, None, html)])
    )
    targets = {target for (target,) in collect_multiset(aliases, "target")}
    assert targets == {"https://a.org/x/b?x=1&y=2", "https://other.org/c", None}


def test_blocks_propagate_to_aliases_unless_overridden_by_explicit_allow(spark):
    pages = [
        (1, "http://a.org/1", make_canonical_link(BLOCKED)),
        (2, "https://A.org/2#top", '<meta http-equiv="refresh" content="0;url=/hop">'),
        (3, "http://b.net/es/3", make_canonical_link("http://a.org/4")),
        (4, "http://a.org/4", None),
        (5, "http://a.org/5", make_canonical_link(ALLOWED)),
        (6, "http://b.net/fr/6", make_canonical_link("http://a.org/5")),
        (7, ALLOWED, ""),
        (8, "http://a.org/1?other", make_canonical_link("http://a.org/9")),
    ]
    redirects = spark.sql(
        "SELECT 'http://a.org/hop' AS url, 'http://a.org/1' AS target"
    )
    result_df = classify_urls(make_pages(spark, pages), URL_RULES, redirects)
    assert collect_tuples(result_df, "page_id", "verdict", "by_alias") == [
        (1, BLOCK, True),
        (2, BLOCK, True),
        (3, BLOCK, False),
        (4, BLOCK, True),
        (5, ALLOW, True),
        (6, BLOCK, False),
        (7, ALLOW, False),
        (8, ALLOW, False),
    ]


def test_allow_rule_takes_precedence_on_tie(spark):
    rules = [Rule(BLOCK, "a.org"), Rule(ALLOW, "org", "/xy")]
    result_df = classify_urls(make_pages(spark, [(1, "http://a.org/xy", "")]), rules)
    assert collect_tuples(result_df, "rule", "verdict") == [("org/xy", ALLOW)]
