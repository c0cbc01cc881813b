"""URL allow and block rules that also apply to addresses that redirect or point to a blocked URL.

Redirects and canonical links are the edges of a graph whose connected components are groups of aliases. All logic
uses DataFrame expressions, so no Python runs on the executors.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
    translate,
    when,
)

from gaugewell.operators.components import connected_components
from gaugewell.operators.joins import FEW_SALTS, lookup_join, salted_join
from gaugewell.sources.storage import materialize

ALLOW = "allow"
BLOCK = "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Comments and scripts are matched only to skip the tags inside them.
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?\s*canonical\b).*\shref\s*=\s*["']?\s*([^"'\s]+)"""
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*[;,]\s*url\s*=\s*["']?([^"'\s]+)"""
_MIRROR_HOST_PATTERN = r"^(?:www|m)\.(?=[^/?]*\.)"
_TRACKING_PARAMETER_PATTERN = r"(?<=[?&])(?:utm_\w+|gclid|fbclid|ref)=[^&]*&?"
_DIRECTORY_SUFFIX_PATTERN = r"^([^?]*?)/(?:index\.html?)?(?=\?|\z)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return coalesce(
        translate(regexp_extract(url, _URL_PARTS_PATTERN, 1), _UPPER, _UPPER.lower()),
        lit(""),
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if missing."""
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, 2), lit(""))


def _url_address(url: Column | str) -> Column:
    """Strip a URL's scheme and fragment, since neither identifies a different page."""
    return concat_ws(
        "", url_host(url), url_path(url), regexp_extract(url, _URL_PARTS_PATTERN, 3)
    )


def _normalize_address(address: Column) -> Column:
    """Strip the mirror prefix, tracking parameters, index file and trailing slash from an address."""
    stripped = regexp_replace(
        regexp_replace(address, _TRACKING_PARAMETER_PATTERN, ""), r"[?&]\z", ""
    )
    return regexp_replace(
        regexp_replace(stripped, _MIRROR_HOST_PATTERN, ""),
        _DIRECTORY_SUFFIX_PATTERN,
        "$1",
    )


def _resolve_url(reference: Column, base_url: Column) -> Column:
    """Resolve a link to an absolute URL, leaving ``..`` as is. Return null for hostless schemes and bare fragments."""
    origin = regexp_extract(base_url, r"(?s)^.*?://[^/?#]*", 0)
    base_dir = coalesce(
        nullif(regexp_extract(url_path(base_url), r"(?s)^.*/", 0), lit("")), lit("/")
    )
    return (
        when(reference.rlike(r"^[A-Za-z][\w+.-]*://"), reference)
        .when(reference.rlike(r"^(?:[A-Za-z][\w+.-]*:|#)"), None)
        .when(
            reference.startswith("//"),
            concat(substring_index(origin, "//", 1), reference),
        )
        .when(reference.startswith("/"), concat(origin, reference))
        .when(reference.startswith("?"), concat(origin, url_path(base_url), reference))
        .otherwise(concat(origin, base_dir, regexp_replace(reference, r"^\./", "")))
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refreshes from ``html`` as ``source`` (the page's ``url``) and ``target``."""
    tags = pages.select(
        "url",
        explode(regexp_extract_all("html", lit(_HEAD_TAGS_PATTERN), 1)).alias("tag"),
    )
    reference = concat(
        regexp_extract("tag", _CANONICAL_LINK_PATTERN, 1),
        regexp_extract("tag", _META_REFRESH_PATTERN, 1),
    )
    references = tags.select(
        "url", replace(reference, lit("&amp;"), lit("&")).alias("reference")
    )
    target = _resolve_url(col("reference"), col("url"))
    return references.filter(col("reference") != "").select(
        col("url").alias("source"), target.alias("target")
    )


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for ``apply_url_rules`` from a small collection of (verdict, host, path) tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    schema = "array<struct<verdict: string, host: string, path: string>>"
    return spark.range(1, numPartitions=1).select(inline(rule_array.cast(schema)))


def _match_longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched ``address`` with its longest matching ``rule`` and that rule's ``allows`` flag."""
    rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        translate("host", _UPPER, _UPPER.lower()).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        (col("verdict") == ALLOW).alias("allows"),
    )
    max_domain_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    url = concat(lit("://"), "address")
    domains = array_distinct(
        array(*(substring_index("host", ".", -n - 1) for n in range(max_domain_labels)))
    )
    candidates = addresses.select(
        "address", url_host(url).alias("host"), url_path(url).alias("path")
    ).select("address", "path", explode(domains).alias("domain"))
    rule = concat("domain", "prefix")
    precedence = struct(length(rule), "allows", rule.alias("rule"))
    return (
        lookup_join(candidates, rules, ["domain"])
        .filter(startswith("path", "prefix"))
        .groupBy("address")
        .agg(F.max(precedence).alias("winner"))
        .select("address", "winner.rule", "winner.allows")
    )


def _build_edges(
    addresses: DataFrame, links: DataFrame, infer_aliases: bool
) -> DataFrame:
    edges = links.select(
        _url_address("source").alias("source"), _url_address("target").alias("target")
    )
    if infer_aliases:
        edges = edges.union(
            addresses.select("address", _normalize_address(col("address")))
        )
    return edges.filter(
        (col("source") != "") & (col("target") != "") & (col("source") != col("target"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, links: DataFrame, infer_aliases: bool = True
) -> DataFrame:
    """Return each ``page_id`` with the ``host`` and ``path`` of its ``url``, the matching ``rule`` and a ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest matching rule takes precedence, and allow rules win ties.

    ``links`` has the ``source`` and ``target`` URLs of redirects and canonical links, which need not be in ``pages``.
    With ``infer_aliases``, a page also links to its address without ``www.``, ``m.``, tracking parameters and trailing
    slash. A page with no matching rule inherits the rules of its aliases, where an explicit allow overrides any block;
    the applied rule is reported in ``alias_rule``. If no alias matches a rule either, the page is allowed.

    Each input row produces one output row, including duplicates and null ids. A URL that is null or lacks ``://`` has
    an empty host and path, no rule and no aliases. Rules without a host or a known verdict are ignored, and a null
    path matches every path. Other columns are ignored, and any of the tables may be empty.
    """
    parsed = pages.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        _url_address("url"),
    )
    parsed = materialize(parsed.toDF("page_id", "host", "path", "address"))
    aliases = connected_components(
        materialize(_build_edges(parsed, links, infer_aliases))
    )
    members = (
        parsed.select("address", col("address").alias("root"))
        .union(aliases.select(explode(array("node", "root")), "root"))
        .groupBy("address")
        .agg(F.min("root").alias("root"))
    )
    members = materialize(
        members.join(_match_longest_rules(members, rules), "address", "left")
    )
    top_rule = F.max(struct("allows", length("rule"), "rule")).alias("decisive")
    component_rules = (
        members.filter(col("rule").isNotNull()).groupBy("root").agg(top_rule)
    )
    verdicts = salted_join(
        members, component_rules, ["root"], "left", FEW_SALTS
    ).select(
        "address",
        "rule",
        when(coalesce("allows", "decisive.allows", lit(True)), ALLOW)
        .otherwise(BLOCK)
        .alias("verdict"),
        when(isnull("rule"), col("decisive.rule")).alias("alias_rule"),
    )
    return salted_join(parsed, verdicts, ["address"], "inner", FEW_SALTS).drop(
        "address"
    )
