"""URL allowlist and blocklist filtering that scales to any list size using sort-merge range joins."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewheel.llm.batches import sanitize_text
from tidewheel.llm.prefix_join import join_prefixes
from tidewheel.operators.joins import force_sort_merge_join
from tidewheel.session import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict`` to ``pages``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest rule (host plus path) takes precedence, with ties broken by the
    longer host. A rule listed with both verdicts resolves to ``block``. Unmatched URLs get the ``default`` verdict.

    The host is everything between the first ``://`` and the path, with ASCII letters lowercased. A null URL, or one
    without ``://``, has an empty host and path and matches no rule. A rule with a null path covers its whole host.
    Rules without a host or verdict are ignored, and an unknown verdict raises an error. Duplicate pages are preserved,
    and existing columns with the four output names are overwritten.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default must be {ALLOW!r} or {BLOCK!r}")
    host, path = (
        F.regexp_extract(sanitize_text(url_col), HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path}).alias("page")
    decisions = _match_rules(
        parsed.select("host", "path").distinct(), _normalize_rules(rules)
    ).alias("decision")
    join_condition = [
        F.col(f"page.{name}") == F.col(f"decision.{name}") for name in ("host", "path")
    ]
    return (
        parsed.drop("rule", "verdict")
        .join(force_sort_merge_join(decisions), join_condition, "left")
        .select(
            "page.*",
            "decision.rule",
            F.coalesce("decision.verdict", F.lit(default)).alias("verdict"),
        )
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the best matching rule for each URL with two prefix joins: first on domain, then on path."""
    domains = rules.select("domain").distinct()
    candidates = join_prefixes(
        urls, _reversed_host("host"), domains, _reversed_host("domain")
    )
    candidates = candidates.select(
        "host", "path", F.explode("matches.domain").alias("domain")
    )
    key, prefix = (
        F.concat(_reversed_host("domain"), F.lit("/"), path)
        for path in ("path", "prefix")
    )
    matched = join_prefixes(candidates, key, rules, prefix).select(
        "host", "path", F.inline(F.slice("matches", -1, 1))
    )
    rule = F.concat("domain", "prefix")
    best = F.max(
        F.struct(F.length(rule), F.length("domain"), rule.alias("rule"), "verdict")
    )
    return (
        matched.groupBy("host", "path")
        .agg(best.alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    verdict_error = F.raise_error(F.concat(F.lit("Unknown verdict: "), "verdict"))
    is_blocked = F.when(
        F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict") == BLOCK
    ).otherwise(verdict_error)
    return materialize(
        rules.where("host != '' AND verdict IS NOT NULL")
        .groupBy(
            _lower_ascii(sanitize_text("host")).alias("domain"),
            sanitize_text("path").alias("prefix"),
        )
        .agg(F.when(F.bool_or(is_blocked), BLOCK).otherwise(ALLOW).alias("verdict")),
        "url-rules",
    )


def _reversed_host(host_col: str) -> Column:
    """Convert ``a.example.net`` to ``net.example.a.``, so only the host and its parent domains match by prefix."""
    return F.concat(F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit("."))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
