"""URL filtering with allow and block rules that propagate to a page's aliases.

Redirects and canonical links identify two URLs as the same page, and the connected components of
that graph form the alias groups. A rule that matches a URL directly always takes precedence. A URL
with no matching rule is blocked if a rule blocks one of its aliases, unless a rule explicitly
allows another. All other URLs are allowed.
"""

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import urljoin

from pyspark.sql import DataFrame

from reeltally.functions.sql import aggregate, let, string_literal
from reeltally.llm.batches import map_rows
from reeltally.llm.components import connected_components
from reeltally.llm.corpus import ScratchWorkspace, materialize_result
from reeltally.operators.joins import salted_join

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL = string_literal(r"://([^/?#]*)([^?#]*)([^#]*)")
# Captures a link or meta tag. Comments and scripts also match, so tags inside them are skipped.
_TAG = string_literal(
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL = string_literal(r"(?i)(^|\s)canonical(\s|$)")
_REFRESH_TARGET = string_literal(
    r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""
)


class Rule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def extract_page_aliases(pages: DataFrame) -> DataFrame:
    """Return ``url`` and absolute ``target`` for each canonical link or meta refresh in ``html``."""
    is_canonical = (
        f"tag ILIKE 'link%' AND {_extract_attribute('rel')} RLIKE {_CANONICAL}"
    )
    is_refresh = (
        f"tag ILIKE 'meta%' AND lower({_extract_attribute('http-equiv')}) = 'refresh'"
    )
    link_expr = (
        f"CASE WHEN {is_canonical} THEN {_extract_attribute('href')}"
        f" WHEN {is_refresh} THEN regexp_extract({_extract_attribute('content')}, {_REFRESH_TARGET}) END"
    )
    tags = pages.selectExpr("url", f"explode(regexp_extract_all(html, {_TAG})) AS tag")
    links = tags.filter("tag != '' AND url IS NOT NULL").selectExpr(
        "url", f"{link_expr} AS link"
    )
    return map_rows(
        links.filter("link != ''"),
        ["url"],
        ["url", "link"],
        _resolve_url,
        "target STRING",
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], redirects: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching ``rule`` and ``verdict``.

    The longest matching rule takes precedence, and ties go to an allow rule. ``by_alias`` marks
    verdicts inherited from an alias. Aliases come from the pages' ``html`` and from ``redirects``,
    a table of ``url`` and ``target`` such as a crawl log, and need not appear in ``pages``. Two
    URLs are equal if their host, path and query match.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed.
    A null ``html`` yields no links. Duplicate rows are preserved, other columns are ignored, and
    empty input returns no rows.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")
    aliases = extract_page_aliases(pages)
    if redirects is not None:
        aliases = aliases.union(redirects.select("url", "target"))
    edges = aliases.selectExpr(
        f"{_normalize_url('url')} AS a", f"{_normalize_url('target')} AS b"
    )
    alias_verdicts = _classify_alias_groups(edges.filter("a != '' AND b != ''"), rules)
    page_rules = _with_matching_rule(
        pages.selectExpr("page_id", f"{_normalize_url('url')} AS address"), rules
    )
    return salted_join(
        page_rules, alias_verdicts, ["address"], ["page_id"], "left"
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "fit.rule",
        f"coalesce(fit.verdict, group_verdict, '{ALLOW}') AS verdict",
        "fit IS NULL AND group_verdict IS NOT NULL AS by_alias",
    )


def _classify_alias_groups(edges: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the ``group_verdict`` for each ``address`` in an alias group with a matching rule."""
    with ScratchWorkspace(edges.sparkSession) as scratch:
        members = connected_components(edges, scratch).toDF("address", "component")
        verdict_expr = (
            f"IF(any(fit.verdict = '{ALLOW}'), '{ALLOW}', '{BLOCK}') AS group_verdict"
        )
        matched = _with_matching_rule(members, rules).filter("fit IS NOT NULL")
        group_verdicts = scratch.store(aggregate(matched, ["component"], verdict_expr))
        classified = salted_join(
            members, group_verdicts, ["component"], ["address"], "inner"
        )
        return materialize_result(classified.drop("component"))


def _normalize_url(url: str) -> str:
    """Build SQL that drops a URL's scheme and fragment and lower-cases its host.

    The result starts with ``://``, or is '' if the URL lacks that separator.
    """
    host, path, query = (
        f"regexp_extract({url}, {_URL}, {group})" for group in (1, 2, 3)
    )
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    address = f"concat('://', translate({host}, '{letters}', '{letters.lower()}'), {path}, {query})"
    return f"IF(contains({url}, '://'), {address}, '')"


def _with_matching_rule(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path`` and ``fit`` (the matching rule and verdict) for each ``address``."""
    match_exprs = []
    for rule in sorted(rules, key=lambda rule: (-len(rule.host + rule.path), rule)):
        host = string_literal(f".{rule.host.lower()}")
        path = string_literal(rule.path)
        rule_struct = f"struct({string_literal(rule.host + rule.path)} AS rule, '{rule.verdict}' AS verdict)"
        match_exprs.append(
            f"IF(endswith('.' || host, {host}) AND startswith(path, {path}), {rule_struct}, NULL)"
        )
    match_exprs.append("CAST(NULL AS STRUCT<rule: STRING, verdict: STRING>)")
    parsed = df.selectExpr(
        "*",
        f"regexp_extract(address, {_URL}, 1) AS host",
        f"regexp_extract(address, {_URL}, 2) AS path",
    )
    return parsed.selectExpr("*", f"coalesce({', '.join(match_exprs)}) AS fit")


def _extract_attribute(name: str) -> str:
    """Build SQL for the unquoted value of an attribute of ``tag``, or '' if it is missing."""
    pattern = string_literal(rf"""(?is)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""")
    unquoted = """IF(left(value, 1) IN ('"', "'"), substr(value, 2, length(value) - 2), value)"""
    return let(f"trim({unquoted})", value=f"regexp_extract(tag, {pattern})")


def _resolve_url(url: str, link: str) -> tuple[str | None]:
    try:
        return (urljoin(url, link.strip().replace("&amp;", "&")),)
    except ValueError:
        return (None,)
