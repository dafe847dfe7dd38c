"""Allow or block pages by URL in Spark SQL, using explicit rules first and falling back to host reputation."""

import string
from collections.abc import Collection, Mapping
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.host_reputation import (
    ReputationModel,
    fit_reputation,
    extract_last_labels,
    beta_lower_bound,
    compute_posteriors,
)
from tallydock.llm.words import text_or_empty
from tallydock.operators.joins import skew_join

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_COLUMNS = ["host", "path"]
_AUTHORITY_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a ``(rule, verdict)`` DataFrame from a small mapping such as ``{"example.org/ads/": "block"}``.

    Larger blocklists can be supplied as any table with these columns.
    """
    rules, rule_verdicts = (
        F.lit(list(items)).cast("array<string>")
        for items in (verdicts, verdicts.values())
    )
    return spark.range(1, numPartitions=1).select(
        F.explode(F.map_from_arrays(rules, rule_verdicts)).alias("rule", "verdict")
    )


def fit_host_reputation(
    labelled_pages: DataFrame, suffixes: Collection[str] = ()
) -> ReputationModel:
    """Fit a host reputation model on pages with ``url`` and ``is_bad`` columns; see `fit_reputation`."""
    return fit_reputation(
        labelled_pages.select(_extract_host_and_path()[0], "is_bad"), suffixes
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    reputation: ReputationModel,
    *,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each row's ``page_id``, the ``host`` and ``path`` of its ``url``, the matching ``rule`` and a ``verdict``.

    A rule is a host plus a path prefix, and matches that host and its subdomains. The longest matching rule wins;
    ties go to the longer host, then to the blocking rule. If no rule matches, a page is blocked only when the
    lower bound on its host's bad page rate, at the given ``confidence``, exceeds ``max_bad_rate``.
    The output also includes the host's ``labelled_pages``, expected ``bad_rate`` and ``bad_rate_bound``.

    A URL that is null or has no ``://`` gets an empty host and path, and the crawl-wide reputation. Rules containing
    a null are ignored. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    parsed_urls = pages.select("page_id", *_extract_host_and_path())
    alpha, beta = F.col("alpha"), F.col("beta")
    host_stats = compute_posteriors(parsed_urls, reputation).select(
        "host",
        "labelled_pages",
        (alpha / (alpha + beta)).alias("bad_rate"),
        beta_lower_bound(alpha, beta, NormalDist().inv_cdf(confidence)).alias(
            "bad_rate_bound"
        ),
    )
    joined = skew_join(
        skew_join(
            parsed_urls, _match_rules(parsed_urls, rules), _HOST_PATH_COLUMNS, "left"
        ),
        host_stats,
        "host",
        "left",
    )
    verdict = F.coalesce(
        "verdict",
        F.when(F.col("bad_rate_bound") > max_bad_rate, BLOCK).otherwise(ALLOW),
    )
    return joined.select(
        "page_id",
        *_HOST_PATH_COLUMNS,
        "rule",
        verdict.alias("verdict"),
        *host_stats.columns[1:],
    )


def _extract_host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(text_or_empty("url"), _AUTHORITY_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_rules(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each distinct host and path that matches any rule.

    Each path is truncated to the prefix lengths used by the rules of each parent host, then equi-joined. A URL is
    therefore never compared with a host's non-matching rules, however many the blocklist contains.
    """
    raw_host = F.substring_index("rule", "/", 1)
    rule_parts = _ascii_lower(raw_host).alias("parent"), F.substr(
        "rule", F.length(raw_host) + 1
    ).alias("start")
    rules = rules.select("rule", "verdict").dropna().select(*rule_parts, "verdict")
    prefix_lengths = rules.groupBy("parent").agg(
        F.collect_set(F.length("start")).alias("lengths")
    )
    max_depth = rules.agg(F.coalesce(F.max(_label_count("parent")), F.lit(1))).scalar()
    with_depth = parsed_urls.select(
        *_HOST_PATH_COLUMNS, F.least(_label_count("host"), max_depth).alias("depth")
    )
    parent_hosts = F.transform(
        F.sequence(F.lit(1), "depth"),
        lambda count: extract_last_labels(F.col("host"), count),
    )
    candidates = skew_join(
        with_depth.select(*_HOST_PATH_COLUMNS, F.explode(parent_hosts).alias("parent")),
        prefix_lengths,
        "parent",
    )
    prefixes = F.array_distinct(
        F.transform("lengths", lambda length: F.left(F.col("path"), length))
    )
    matches = skew_join(
        candidates.withColumn("start", F.explode(prefixes)),
        rules.distinct(),
        ["parent", "start"],
    )
    rule = F.concat("parent", "start").alias("rule")
    best_match = F.max(
        F.struct(
            F.length(rule),
            F.length("parent"),
            F.col("verdict") == BLOCK,
            rule,
            "verdict",
        )
    )
    return (
        matches.groupBy(_HOST_PATH_COLUMNS)
        .agg(best_match.alias("best"))
        .select(*_HOST_PATH_COLUMNS, "best.rule", "best.verdict")
    )


def _label_count(host_column: str) -> Column:
    return F.regexp_count(host_column, F.lit(r"\.")) + 1
