"""URL filtering with allow and block rules that propagate to a page's aliases.

URLs connected by redirects or canonical links serve the same content. They form connected
components, and a URL with no matching rule inherits the decision of its component, where an
allow rule takes precedence over any block rule.
"""

import html
from functools import partial
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    to_json,
    translate,
    trim,
    when,
    xxhash64,
)

from lienhouse.errors import InvalidInputError
from lienhouse.llm.tasks import Batches, iter_rows, map_batches
from lienhouse.operators.components import connected_components
from lienhouse.operators.joins import lookup_join, measure_bytes
from lienhouse.session import checkpoint

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"

# Also consume comments, scripts and styles, so tag-like text inside them is not matched as a tag.
_LINK_AND_META_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1|\z)"
    r"""|((?:link|meta)\s(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+))"""
)
_REFRESH_TARGET_PATTERN = r"""(?is)^\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def url_host(url: str | Column) -> Column:
    """Extract the host (first `://` up to `/`, `?` or `#`), ASCII-lowercased; empty if absent."""
    return _lower_ascii(_url_part(url, 1))


def url_path(url: str | Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if null or missing `://`."""
    return _url_part(url, 2)


def normalize_url(url: str | Column) -> Column:
    """Build the key used to match aliases: the URL without its scheme and fragment."""
    return concat(url_host(url), url_path(url), _url_part(url, 3))


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return `(url, target)` for each canonical link and meta refresh in a page's `html`.

    Relative targets are resolved against the page's `url`. Null URLs, null HTML and empty or
    unresolvable targets are skipped.
    """

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        return when(
            tag.ilike("link%") & is_canonical, _extract_attribute(tag, "href")
        ).when(
            tag.ilike("meta%") & is_refresh,
            regexp_extract(
                _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
            ),
        )

    tags = array_remove(
        regexp_extract_all("html", lit(_LINK_AND_META_TAG_PATTERN), 2), ""
    )
    links = (
        pages.filter("url IS NOT NULL")
        .select("url", explode_outer(tags).alias("tag"))
        .select("url", trim(extract_target(col("tag"))).alias("target"))
        .filter("target <> ''")
    )
    return map_batches(links, _resolve_targets, "url string, target string").dropna()


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add `host`, `path`, `rule`, `alias_rule` and `verdict` columns based on each page's `url`.

    `rules` has `action` (allow or block), `host` and `path` columns. A rule matches URLs on its
    host or any subdomain whose path starts with the rule's path. The longest match sets `rule`
    and `verdict`, with allow winning ties. A URL with no match inherits the verdict of its
    aliases, with the deciding rule in `alias_rule`, and is otherwise allowed. `links` has
    `(url, target)` rows from `extract_alias_links` or crawler redirects; their endpoints need not
    appear in `pages`.

    A URL that is null or lacks `://` has an empty host and path, matches no rule and has no
    aliases. Links with such an endpoint, self-loops and duplicate links are ignored. A null rule
    path is treated as empty; a rule without a host or a valid action raises `InvalidInputError`.
    All input rows are preserved, including duplicates, as are all columns except those replaced
    by the new ones. Any of the three inputs may be empty.
    """
    rules, max_labels = _prepare_rules(rules)
    keyed_pages = pages.drop("host", "path", "rule", "alias_rule", "verdict").select(
        normalize_url("url").alias("address"), struct("*").alias("row")
    )
    edges = links.select(
        normalize_url("url").alias("source"), normalize_url("target").alias("target")
    )
    roots = connected_components(
        edges.filter("source RLIKE '^[^/?]' AND target RLIKE '^[^/?]'")
    )
    aliases = roots.union(roots.selectExpr("root AS node", "root").distinct()).toDF(
        "address", "root"
    )
    addresses = (
        keyed_pages.select("address").union(aliases.select("address")).distinct()
    )
    rule_matches = checkpoint(_match_longest_rules(addresses, rules, max_labels))

    # Allow rules take precedence because "allow" sorts before "block".
    component_rules = checkpoint(
        aliases.join(rule_matches, "address")
        .groupBy("root")
        .agg(expr("min(struct(action, -length(rule), rule)) AS decisive"))
        .selectExpr(
            "root", "decisive.action AS alias_action", "decisive.rule AS alias_rule"
        )
    )
    alias_rules = lookup_join(
        aliases, component_rules, ["root"], salt_by=["address"], how="inner"
    )
    decisions = checkpoint(
        rule_matches.join(alias_rules.drop("root"), "address", "full")
    )
    keyed_pages = keyed_pages.withColumn("content", xxhash64(to_json("row")))
    return lookup_join(keyed_pages, decisions, ["address"], salt_by=["content"]).select(
        "row.*",
        url_host("row.url").alias("host"),
        url_path("row.url").alias("path"),
        "rule",
        expr("IF(rule IS NULL, alias_rule, NULL) AS alias_rule"),
        expr("coalesce(action, alias_action, 'allow') AS verdict"),
    )


def _prepare_rules(rules: DataFrame) -> tuple[DataFrame, int]:
    """Validate rules; return distinct `(domain, prefix, action)` and the max labels per domain."""
    rules = checkpoint(
        rules.select(
            _lower_ascii(col("host")).alias("domain"),
            expr("coalesce(path, '') AS prefix"),
            "action",
        ).distinct()
    )
    invalid_count, max_labels = rules.selectExpr(
        "count_if((domain <> '' AND action IN ('allow', 'block')) IS NOT TRUE)",
        "coalesce(max(size(split(domain, '[.]'))), 1)",
    ).first()
    if invalid_count:
        raise InvalidInputError(
            f"{invalid_count} rules lack a host, or are neither allow nor block"
        )
    return rules, max_labels


def _match_longest_rules(
    addresses: DataFrame, rules: DataFrame, max_labels: int
) -> DataFrame:
    """Return `(address, rule, action)` with the longest rule for each matched address.

    Each address is joined on its host suffixes, then on one path prefix per distinct rule prefix
    length. This avoids comparing it with every rule for its host, however many there are.
    """
    url = concat(lit("://"), "address")
    host_suffixes = f"transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels))"
    domains = addresses.select(
        "address", url_host(url).alias("host"), url_path(url).alias("path")
    ).selectExpr(
        "address", "path", f"explode(array_distinct({host_suffixes})) AS domain"
    )
    rules_bytes = measure_bytes(rules)
    join_rules = partial(
        lookup_join, salt_by=["address"], how="inner", table_bytes=rules_bytes
    )
    prefix_lengths = rules.selectExpr("domain", "length(prefix) AS width").distinct()
    path_prefixes = (
        join_rules(domains, prefix_lengths, ["domain"])
        .filter("width <= length(path)")
        .selectExpr("address", "domain", "left(path, width) AS prefix")
    )
    return (
        join_rules(path_prefixes, rules, ["domain", "prefix"])
        .withColumn("rule", concat("domain", "prefix"))
        .groupBy("address")
        .agg(expr("min(struct(-length(rule), action, rule)) AS longest"))
        .select("address", "longest.rule", "longest.action")
    )


def _url_part(url: str | Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _extract_attribute(tag: Column, name: str) -> Column:
    pattern = rf"""(?is)\s{name}\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|\S*)"""
    return regexp_extract(tag, pattern, 1)


def _resolve_targets(batches: Batches) -> Batches:
    def resolve(url: str, target: str) -> str | None:
        try:
            return urljoin(url, html.unescape(target))
        except ValueError:
            return None

    for batch in batches:
        targets = pa.array(
            [resolve(**link) for link in iter_rows([batch])], pa.string()
        )
        yield pa.record_batch({"url": batch["url"], "target": targets})
