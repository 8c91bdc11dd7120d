"""Filter pages by URL using explicit rules, falling back to host reputation.

Reputation is the rate of bad pages under a hierarchical beta-binomial model. Suffix rates vary around the global rate,
registered domains around their suffix, and hosts around their domain. The variance at each level is estimated from the
labelled pages. A host with many labels is scored mostly on its own data, while one with few or none is shrunk towards
its domain and suffix.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorefold.llm.beta_quantile import with_beta_quantile
from scorefold.operators.relational import join_skewed_lookup, sum_columns
from scorefold.sources.folders import stage

# Common multi-label public suffixes. Every top-level domain is also treated as a suffix.
COMMON_PUBLIC_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "org.au",
    "co.nz",
    "co.jp",
    "co.kr",
    "co.in",
    "co.za",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "blogspot.com",
    "github.io",
)

_HOST_LEVELS = ("suffix", "domain", "site")
# Prior strength in pages: the default when it cannot be estimated from the labels, and the bounds on an estimate.
_DEFAULT_STRENGTH = 10.0
_MIN_STRENGTH = 1.0
_MAX_STRENGTH = 1_000.0


def split_url(url: Column) -> dict[str, Column]:
    """Extract the ``host`` (with A-Z lowercased) and ``path`` after the first ``://``. Both are empty if it is missing."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def longest_matching_rule(host: Column, path: Column, rules: Collection[str]) -> Column:
    """Return the longest ``host/path`` rule that matches the host or a parent domain, and a prefix of the path.

    Ties are broken in favour of the rule with the longer host.
    """
    matches = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        rule_host, slash, path_prefix = rule.partition("/")
        matches.append(
            F.when(
                F.concat(F.lit("."), host).endswith(f".{rule_host}")
                & path.startswith(slash + path_prefix),
                rule,
            )
        )
    return F.coalesce(*matches, F.lit(None).cast("string"))


def _normalise_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(?::\d*)?\z", "")


def _with_suffix_and_domain(
    sites_df: DataFrame, suffixes: Collection[str]
) -> DataFrame:
    """Add the public ``suffix`` and registered ``domain``. An IP address is its own domain, with an empty suffix."""
    site = F.col("site")
    label_counts = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)
    matched_counts = (
        F.when(F.substring_index(site, ".", -count).isin(*suffixes), count)
        for count in label_counts
    )
    num_suffix_labels = F.coalesce(*matched_counts, F.lit(1))
    suffix, domain = (
        F.call_function(
            "substring_index", site, F.lit("."), -num_suffix_labels - extra_labels
        )
        for extra_labels in (0, 1)
    )
    is_ip_address = site.rlike(r"^(?:[\d.]+|\[.*\])\z")
    return sites_df.withColumns(
        {
            "suffix": F.when(is_ip_address, "").otherwise(suffix),
            "domain": F.when(is_ip_address, site).otherwise(domain),
        }
    )


def estimate_prior_strength(counts_df: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the strength of a parent's prior, in pages, from its children's ``labelled`` and ``bad`` counts.

    Uses the ANOVA estimator of beta-binomial overdispersion, pooled over all parents.
    """
    n_labelled = F.col("labelled")
    n_bad = F.col("bad")
    parent_stats_df = (
        counts_df.filter(n_labelled > 0)
        .groupBy(*parent_keys)
        .agg(
            *sum_columns("labelled", "bad"),
            F.count("*").alias("children"),
            F.sum(n_bad * n_bad / n_labelled).alias("explained"),
            F.sum(n_labelled * n_labelled).alias("squares"),
        )
    )
    n_children = F.col("children")
    explained = F.col("explained")
    anova_terms = (
        explained - n_bad * n_bad / n_labelled,
        n_children - 1,
        n_bad - explained,
        n_labelled - n_children,
    )
    totals = parent_stats_df.agg(
        *map(F.sum, anova_terms), F.sum(n_labelled - F.col("squares") / n_labelled)
    ).first()
    ss_between, dof_between, ss_within, dof_within, effective_size = (
        total or 0.0 for total in totals
    )
    if min(dof_between, dof_within) < 1 or ss_between + ss_within < 1e-9:
        return _DEFAULT_STRENGTH
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / effective_size
    return (
        min(max(var_within / var_between, _MIN_STRENGTH), _MAX_STRENGTH)
        if var_between > 0
        else _MAX_STRENGTH
    )


def _with_posteriors(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the posterior ``alpha`` and ``beta`` of the bad rate to counts at the hierarchy level given by ``keys``."""
    n_labelled = F.col("labelled")
    n_bad = F.col("bad")
    parent_keys = keys[:-1]
    strength = estimate_prior_strength(counts_df, parent_keys)
    # Pages within a child are correlated, so discount them to stop one large child from dominating its siblings.
    discount = (strength + 1) / (strength + n_labelled)
    pooled_df = counts_df.groupBy(*parent_keys).agg(
        F.sum(discount * n_labelled).alias("labelled"),
        F.sum(discount * n_bad).alias("bad"),
    )
    if parent_keys:
        counts_df = join_skewed_lookup(
            counts_df,
            _with_posteriors(stage(pooled_df), parent_keys).select(
                *parent_keys, "alpha", "beta"
            ),
            parent_keys,
        )
    else:
        total_labelled, total_bad = (total or 0.0 for total in pooled_df.first())
        counts_df = counts_df.withColumns(
            {
                "alpha": F.lit(1 + total_bad),
                "beta": F.lit(1 + total_labelled - total_bad),
            }
        )

    # A child's prior is its parent's posterior excluding the child's own pages, widened by the between-child variance.
    parent_weight = F.col("alpha") + F.col("beta") - discount * n_labelled
    prior_mean = (F.col("alpha") - discount * n_bad) / parent_weight
    prior_weight = strength * parent_weight / (strength + parent_weight + 1)
    return counts_df.withColumns(
        {
            "alpha": prior_weight * prior_mean + n_bad,
            "beta": prior_weight * (1 - prior_mean) + n_labelled - n_bad,
        }
    )


def compute_host_reputation(
    outcomes: DataFrame,
    *,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMMON_PUBLIC_SUFFIXES,
) -> DataFrame:
    """Compute the reputation of each ``site`` from ``url`` and boolean ``bad`` (null for unlabelled pages).

    Returns one row per site with its ``suffix``, ``domain``, ``labelled_pages``, posterior mean ``bad_rate`` and lower
    bound ``bad_rate_bound``. Pages are partially aggregated before the shuffle, so skewed hosts are not a problem.
    """
    pages_df = outcomes.select(
        _normalise_host(split_url(F.col("url"))["host"]).alias("site"),
        F.col("bad").cast("double"),
    )
    counts_df = pages_df.groupBy("site").agg(
        F.count("bad").cast("double").alias("labelled"),
        F.zeroifnull(F.sum("bad")).alias("bad"),
    )
    alpha, beta = F.col("alpha"), F.col("beta")
    posteriors_df = _with_posteriors(
        stage(_with_suffix_and_domain(counts_df, suffixes)), _HOST_LEVELS
    )
    return with_beta_quantile(posteriors_df, 1 - confidence).select(
        *_HOST_LEVELS,
        F.col("labelled").cast("long").alias("labelled_pages"),
        (alpha / (alpha + beta)).alias("bad_rate"),
        F.col("quantile").alias("bad_rate_bound"),
    )


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Mapping[str, str] | None = None,
    *,
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMMON_PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return each ``page_id`` with the ``host``, ``path``, ``rule``, ``verdict`` and host reputation of its ``url``.

    A matching rule takes precedence. Otherwise, a page is blocked if its host's bad rate exceeds ``max_bad_rate`` at
    the given confidence. Pages exactly at the threshold are allowed, as are all unmatched pages if there are no labels.

    Null and malformed URLs map to the empty host, which matches no rule. Duplicate pages each produce a row, and
    duplicate outcomes are each counted. Null ids pass through, other columns are ignored, and empty input gives
    empty output.

    Args:
        outcomes: Labelled pages with ``url`` and boolean ``bad``. They do not need to appear in ``pages``.
        rules: Mapping from manually curated patterns, such as ``example.org/forum/``, to ``allow`` or ``block``.
    """
    rules = dict(rules or {})
    if not set(rules.values()) <= {"allow", "block"}:
        raise ValueError("a rule must say allow or block")
    all_urls_df = outcomes.select("url", "bad").unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    reputation_df = compute_host_reputation(
        all_urls_df, confidence=confidence, suffixes=suffixes
    )

    host, rule = F.col("host"), F.col("rule")
    urls_df = pages.select("page_id", "url").withColumns(split_url(F.col("url")))
    urls_df = urls_df.withColumns(
        {
            "site": _normalise_host(host),
            "rule": longest_matching_rule(host, F.col("path"), rules),
        }
    )
    block_rules = [pattern for pattern, verdict in rules.items() if verdict == "block"]
    is_blocked = F.when(
        rule.isNull(), F.col("bad_rate_bound") > max_bad_rate
    ).otherwise(rule.isin(block_rules))
    verdict = F.when(is_blocked, "block").otherwise("allow").alias("verdict")
    return join_skewed_lookup(urls_df, reputation_df, ["site"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict,
        "domain",
        "labelled_pages",
        "bad_rate",
        "bad_rate_bound",
    )
