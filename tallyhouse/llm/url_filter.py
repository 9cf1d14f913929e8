"""URL filtering that propagates a block to the aliases of the blocked URL.

Redirects and canonical links indicate that two URLs refer to the same page. The connected
components of those edges form alias classes, and each URL is classified in this order:

1. The longest rule matching the URL itself applies; on a tie, allow takes precedence.
2. Otherwise it is allowed if a rule allows any of its aliases.
3. Otherwise it is blocked if a rule blocks any of its aliases, crawled or not.
4. Otherwise it is allowed.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.staging import store
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = "host string, path string, action string"

# Query parameters that track the traffic source and never affect page content.
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|gclid|fbclid)="
# Also match comments and scripts, so that tags inside them are skipped.
_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|(?:link|meta)\s[^<>]*>)"
)


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return an allow or block verdict for each row of ``pages`` (``page_id``, ``url``, ``html``).

    ``rules`` has the schema `RULE_COLUMNS`; a rule matches its host and all subdomains by path
    prefix. Edges come from the pages' canonical links and meta refresh tags, and from a
    crawler's ``redirects`` (``url``, ``target``). The result has ``page_id``, ``host``, ``path``,
    ``rule`` (the direct match, or null), ``verdict``, ``url``, ``alias_class`` (the class's
    minimum normalized URL) and ``decided_by`` (the URL whose rule set the verdict, or null).

    A URL that is null or has no ``://`` has an empty host and path, no aliases, and is allowed.
    Null or empty HTML yields no edges, and HTML is never truncated. Redirect cycles form ordinary
    alias classes. Duplicate rows and rows with null ids are preserved, other columns are ignored,
    and empty input produces empty output.
    """
    parsed = pages.select(
        "page_id", "url", extract_redirect_targets(F.col("html")).alias("targets")
    )
    parsed = store(parsed, "pages")
    links = parsed.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = store(
        links.withColumn("target", resolve_url(F.col("url"), F.col("target"))), "links"
    )
    edges = links.select(
        normalize_url(F.col("url")), normalize_url(F.col("target"))
    ).toDF("a", "b")
    roots = find_connected_components(edges.dropna())

    urls = parsed.select("url").union(links.select(F.explode(F.array("url", "target"))))
    url_rules = _with_longest_matching_rule(
        store(urls.dropna().distinct(), "urls"), rules
    )
    url_rules = store(
        url_rules.withColumn("node", normalize_url(F.col("url"))), "ruled-urls"
    )
    aliases = lookup_join(url_rules, roots, "node", row_id="url", how="left").select(
        "url", "rule", "action", F.coalesce("root", "node").alias("alias_class")
    )
    verdicts = store(_propagate_verdicts(store(aliases, "aliases")), "verdicts")
    page_urls = parsed.select("page_id", "url")
    return lookup_join(page_urls, verdicts, "url", row_id="page_id", how="left").select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
        "url",
        "alias_class",
        "decided_by",
    )


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _lower_ascii(_extract_or_empty(url, "://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return _extract_or_empty(url, "://[^/?#]*([^?#]*)")


def normalize_url(url: Column) -> Column:
    """Strip the scheme, default port, tracking parameters and fragment; null if host is missing."""
    host = F.regexp_replace(extract_host(url), r":(80|443)\z", "")
    parameters = F.filter(
        F.split(_extract_or_empty(url, r"://[^?#]*\??([^#]*)"), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAMETER),
    )
    host_and_path = F.concat(
        host, F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    )
    query = F.nullif(F.array_join(parameters, "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", host_and_path, query))


def extract_redirect_targets(html: Column) -> Column:
    """Extract the unresolved target URLs of a page's canonical links and meta refresh tags."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.ilike("<link%") & _extract_attribute(tag, "rel").rlike(
            r"(?i)\bcanonical\b"
        )
        is_refresh = tag.ilike("<meta%") & _extract_attribute(tag, "http-equiv").ilike(
            "refresh"
        )
        refresh_url = _extract_or_empty(
            _extract_attribute(tag, "content"), r"""(?i)url\s*=\s*["']?([^"']*)"""
        )
        raw_url = F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return F.replace(F.trim(raw_url), F.lit("&amp;"), F.lit("&"))

    tags = F.regexp_extract_all(html, F.lit(_MARKUP_PATTERN), 0)
    return F.filter(F.transform(tags, extract_target), lambda target: target != "")


def resolve_url(base: Column, target: Column) -> Column:
    """Resolve ``target`` against ``base`` to an absolute URL."""
    origin = _extract_or_empty(base, "^([^/?#]*://[^/?#]*)")
    relative_path = _extract_or_empty(target, "^([^?#]*)")
    base_dir = F.concat(_extract_or_empty(extract_path(base), "(?s)^(.*)/"), F.lit("/"))
    path = (
        F.when(relative_path == "", extract_path(base))
        .when(relative_path.startswith("/"), relative_path)
        .otherwise(F.concat(base_dir, relative_path))
    )
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(
            target.startswith("//"),
            F.concat(_extract_or_empty(base, "^([^/?#]*:)//"), target),
        )
        .when((target == "") | target.startswith("#"), base)
        .when(
            target.isNotNull() & (origin != ""),
            F.concat(
                origin,
                _remove_dot_segments(path),
                _extract_or_empty(target, "(?s)([?#].*)"),
            ),
        )
    )


def _with_longest_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return distinct ``urls`` with the ``rule`` and ``action`` of their longest match, if any."""
    domain_rules = rules.where(F.col("action").isin(ALLOW, BLOCK)).select(
        _lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "action",
    )
    host = F.col("host")
    depths = F.sequence(F.lit(1), F.size(F.split(host, r"\.")))
    domains = urls.withColumn("host", extract_host(F.col("url"))).select(
        "url",
        F.explode(
            F.transform(
                depths,
                lambda n: F.call_function("substring_index", host, F.lit("."), -n),
            )
        ).alias("domain"),
    )
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule).alias("length"),
        (F.col("action") == ALLOW).alias("allows"),
        rule.alias("rule"),
        "action",
    )
    matches = (
        lookup_join(
            domains, domain_rules.where(F.col("domain") != ""), "domain", row_id="url"
        )
        .where(extract_path(F.col("url")).startswith(F.col("prefix")))
        .select("url", precedence.alias("fit"))
    )
    return (
        matches.unionByName(urls, allowMissingColumns=True)
        .groupBy("url")
        .agg(F.max("fit").alias("fit"))
        .select("url", "fit.rule", "fit.action")
    )


def _propagate_verdicts(urls: DataFrame) -> DataFrame:
    """Propagate each alias class's verdict to its URLs that have no matching rule."""
    allow_first = F.struct((F.col("action") != ALLOW).alias("blocks"), "url", "action")
    class_verdicts = (
        urls.dropna(subset=["action", "alias_class"])
        .groupBy("alias_class")
        .agg(F.min(allow_first).alias("shared"))
    )
    has_rule = F.col("rule").isNotNull()
    joined = lookup_join(
        urls, store(class_verdicts, "classes"), "alias_class", row_id="url", how="left"
    )
    return joined.select(
        "url",
        "rule",
        "alias_class",
        F.coalesce("action", "shared.action").alias("verdict"),
        F.when(has_rule, F.col("url"))
        .otherwise(F.col("shared.url"))
        .alias("decided_by"),
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments in an absolute path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = _extract_or_empty(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
    )
    return F.btrim(raw_value, F.lit("\"'"))


def _extract_or_empty(text: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(text, pattern, 1), F.lit(""))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
