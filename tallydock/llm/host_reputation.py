"""Estimate each host's bad-page rate in Spark SQL, using empirical Bayes over host, registered domain and suffix.

Host rates follow a beta distribution around their domain's rate, domain rates around their suffix's, and suffix
rates around the crawl-wide rate. The *strength* of each of these three priors, a pseudo-count in pages, is
estimated from the variance between siblings.

Counts are aggregated bottom-up and posteriors are propagated top-down. In the upward pass, the prior strength caps
each child's effective sample size, so one very large host cannot dominate a heterogeneous domain. In the downward
pass, each level excludes the branch being scored, so no page is counted twice.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import skew_join
from tallydock.runtime.scratch import materialize

HOST_LEVELS = ("host", "domain", "suffix")

# Common second-level domains under country-code TLDs, as in example.co.uk.
_COUNTRY_SECOND_LEVEL_PATTERN = r"\.(ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}\z"
_IP_ADDRESS_PATTERN = r"^(\[.*\]|[0-9.]+)\z"
# Minimum, maximum and default prior strength, in pages. The default applies when there are no siblings to compare.
_WEAKEST = 1.0
_STRONGEST = 1000.0
_UNKNOWN_STRENGTH = 10.0


class ReputationModel(NamedTuple):
    """A materialized table of ``pages`` and ``bad`` counts per name, and a prior strength, for each of `HOST_LEVELS`."""

    evidence: dict[str, DataFrame]
    strengths: dict[str, float]
    crawl_pages: float
    crawl_bad: float
    suffixes: Collection[str]


def fit_reputation(
    outcomes: DataFrame, suffixes: Collection[str] = ()
) -> ReputationModel:
    """Fit the model on ``host`` and ``is_bad``. Duplicate rows each count; rows missing either value are ignored.

    ``suffixes`` lists additional public suffixes, such as ``github.io``, under which anyone can register a domain.
    """
    labelled = outcomes.select(
        _normalize_host(F.col("host")).alias("host"),
        F.col("is_bad").cast("int").alias("bad"),
    )
    valid = labelled.where((F.col("host") != "") & F.col("bad").isNotNull())
    nodes = valid.groupBy("host").agg(
        F.count("*").alias("pages"), F.sum("bad").alias("bad")
    )
    nodes = nodes.withColumns(_extract_domain_and_suffix(F.col("host"), suffixes))
    evidence, strengths = {}, {}
    for index, level in enumerate(HOST_LEVELS):
        parent_cols = HOST_LEVELS[index + 1 :]
        evidence[level] = materialize(nodes, f"{level}-outcomes")
        strengths[level] = _estimate_prior_strength(evidence[level], parent_cols)
        weight = _inverse_overdispersion(F.col("pages"), strengths[level])
        nodes = (
            evidence[level]
            .groupBy(*parent_cols)
            .agg(*(F.sum(weight * F.col(n)).alias(n) for n in ("pages", "bad")))
        )
    return ReputationModel(evidence, strengths, *nodes.fillna(0.0).first(), suffixes)


def compute_posteriors(hosts: DataFrame, model: ReputationModel) -> DataFrame:
    """Return each distinct ``host`` with ``labelled_pages`` and the posterior ``alpha`` and ``beta`` of its bad-page rate.

    A host with no labelled pages falls back to the prior for its domain, then its suffix, then the whole crawl.
    User info, port and trailing dot are ignored when matching hosts.
    """
    df = (
        hosts.select(F.col("host").alias("asked"))
        .distinct()
        .withColumn("host", _normalize_host(F.col("asked")))
    )
    df = df.withColumns(_extract_domain_and_suffix(F.col("host"), model.suffixes))
    # The crawl-wide rate uses the Jeffreys prior, Beta(0.5, 0.5).
    df = df.withColumns(
        {"alpha": F.lit(model.crawl_bad + 0.5), "total": F.lit(model.crawl_pages + 1)}
    )
    pages, bad = (F.coalesce(name, F.lit(0)) for name in ("pages", "bad"))
    for level in reversed(HOST_LEVELS):
        strength = model.strengths[level]
        evidence = model.evidence[level].select(level, "pages", "bad")
        weight = _inverse_overdispersion(pages, strength)
        other_pages = F.col("total") - weight * pages
        other_bad = F.col("alpha") - weight * bad
        # Moment-match a beta to the combined variance: uncertainty in the parent's rate plus dispersion around it.
        discount = strength / (other_pages + strength + 1)
        df = skew_join(df.drop("pages", "bad"), evidence, level, "left")
        df = df.withColumns(
            {
                "alpha": discount * other_bad + bad,
                "total": discount * other_pages + pages,
            }
        )
    beta = F.col("total") - F.col("alpha")
    return df.select(
        F.col("asked").alias("host"),
        pages.alias("labelled_pages"),
        "alpha",
        beta.alias("beta"),
    )


def beta_lower_bound(alpha: Column, beta: Column, z_score: float) -> Column:
    """Approximate the beta quantile equivalent to ``z_score`` standard deviations below a normal distribution's mean.

    Uses the Cornish-Fisher expansion, which only holds for moderate skewness, so skewness is clamped to [-2, 2].
    """
    total = alpha + beta
    mean = alpha / total
    stddev = F.sqrt(alpha * beta / (total + 1)) / total
    skewness = (
        2 * (beta - alpha) * F.sqrt(total + 1) / ((total + 2) * F.sqrt(alpha * beta))
    )
    adjusted_z = (z_score**2 - 1) / 6 * F.greatest(
        F.lit(-2.0), F.least(F.lit(2.0), skewness)
    ) - z_score
    return F.greatest(F.lit(0.0), mean + adjusted_z * stddev)


def _normalize_host(host: Column) -> Column:
    without_user = F.substring_index(F.coalesce(host, F.lit("")), "@", -1)
    return F.regexp_replace(without_user, r"\.?(:[0-9]*+)?\z", "")


def _extract_domain_and_suffix(
    host: Column, suffixes: Collection[str]
) -> dict[str, Column]:
    """Return the registered domain and public suffix. An IP address is its own domain, with an empty suffix."""
    suffix_labels = F.when(host.rlike(_COUNTRY_SECOND_LEVEL_PATTERN), 2).otherwise(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes} - {1}):
        suffix_labels = F.when(
            F.substring_index(host, ".", -count).isin(*suffixes), count
        ).otherwise(suffix_labels)
    is_ip_address = host.rlike(_IP_ADDRESS_PATTERN)
    return {
        "domain": F.when(is_ip_address, host).otherwise(
            extract_last_labels(host, suffix_labels + 1)
        ),
        "suffix": F.when(is_ip_address, "").otherwise(
            extract_last_labels(host, suffix_labels)
        ),
    }


def extract_last_labels(host: Column, count: Column) -> Column:
    """Return the last ``count`` labels of a hostname, or the whole hostname if it has fewer."""
    return F.call_function("substring_index", host, F.lit("."), -count)


def _inverse_overdispersion(pages: Column, strength: float) -> Column:
    """Return the weight of each child page in its parent's counts: the inverse beta-binomial overdispersion factor."""
    return (strength + 1) / (pages + strength)


def _estimate_prior_strength(
    children: DataFrame, parent_cols: tuple[str, ...]
) -> float:
    """Estimate prior strength by method of moments, from an ANOVA within and between siblings pooled over parents."""
    pages, bad = (F.col(name).cast("double") for name in ("pages", "bad"))
    parent_stats = children.groupBy(*parent_cols).agg(
        (F.sum(bad * bad / pages) - F.sum(bad) ** 2 / F.sum(pages)).alias("between"),
        (F.count("*") - 1).alias("between_freedom"),
        F.sum(bad - bad * bad / pages).alias("within"),
        F.sum(pages - 1).alias("within_freedom"),
        (F.sum(pages) - F.sum(pages * pages) / F.sum(pages)).alias("size"),
    )
    sums = (
        parent_stats.agg(
            *(
                F.sum(name).alias(name)
                for name in parent_stats.columns[len(parent_cols) :]
            )
        )
        .fillna(0)
        .first()
    )
    if sums.between_freedom < 1 or sums.within_freedom < 1:
        return _UNKNOWN_STRENGTH
    within_var = sums.within / sums.within_freedom
    between_var = (sums.between - within_var * sums.between_freedom) / sums.size
    return (
        min(max(within_var / between_var, _WEAKEST), _STRONGEST)
        if between_var > 0
        else _STRONGEST
    )
