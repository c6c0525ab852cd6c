"""Allow or block pages by URL, using explicit rules first and falling back to host reputation.

Reputation is an empirical Bayes estimate. A host's share of bad pages has a beta prior centred on its registered
domain's share, the domain's prior on its suffix's share, and the suffix's prior on the global share. Prior
strength is estimated from the variance between siblings. Hosts with few labels shrink towards their parent,
while hosts with many are scored mostly on their own data. Implemented entirely with the DataFrame API.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sin,
    sqrt,
    struct,
    substring_index,
    try_divide,
    when,
)

from barmill.llm.columns import pack_rows, unpack_rows
from barmill.llm.words import lower_ascii
from barmill.llm.workspace import stored, workspace
from barmill.operators.joins import prepare_for_skew_join, join_lookup

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
IP_ADDRESS_PATTERN = r"\A(\d+(\.\d+){3}|\[.*\])\z"
# Common second-level suffixes under country-code TLDs, as in example.co.uk.
COUNTRY_SUFFIX_PATTERN = r"\.(ac|co|com|edu|go|gob|gov|ne|net|or|org)\.[a-z]{2}\z"
LEVELS = ("all", "suffix", "domain", "site")
# Bounds on prior strength, as pseudo-counts of labelled pages.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 200.0
# Assumed correlation between pages of the same child when aggregating to the parent level.
INTRACLASS_CORRELATION = 0.05


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = (),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_share` and `bad_share_bound` based on each row's `url`.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path runs from
    there to the next `?` or `#`. Both are empty if the URL is null or has no `://`. The longest matching rule
    applies, with ties broken by the longer host, then by block over allow. A page with no matching rule is blocked
    if, at the given confidence, more than `max_bad_share` of its host's pages are bad.

    `labels` has a `url` and a boolean `bad` per labelled page. Every row with a non-null `bad` is counted.
    Unlabelled hosts inherit their parent's estimate. If there are no labels at all, only rules can block a page.
    """
    labelled = labels.select(
        _extract_host(col("url")).alias("host"), col("bad").cast("boolean")
    )
    unlabelled = pages.select(
        _extract_host(col("url")).alias("host"), lit(None).cast("boolean").alias("bad")
    )
    reputation = host_reputation(labelled.unionByName(unlabelled), confidence, suffixes)

    path = coalesce(regexp_extract("url", HOST_AND_PATH_PATTERN, 2), lit(""))
    parsed = pack_rows(pages, host=_extract_host(col("url")), path=path).withColumns(
        {"site": _extract_site(), "fit": _best_matching_rule(rules)}
    )
    reputation_verdict = when(col("bad_share_bound") > max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    classified = join_lookup(
        parsed, reputation, reputation.count(), ["site"], "left"
    ).withColumns(
        {
            "rule": col("fit.rule"),
            "verdict": coalesce("fit.verdict", reputation_verdict),
        }
    )
    return unpack_rows(
        classified, "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )


def host_reputation(
    labels: DataFrame, confidence: float = 0.95, suffixes: Collection[str] = ()
) -> DataFrame:
    """Estimate the posterior mean `bad_share` and lower `bad_share_bound` per `site` from `host` and `bad` columns.

    A site is a host without user info, port or trailing dot. `suffixes` lists multi-label public suffixes beyond
    the common country-code ones. Each IP address is its own domain, and all IP addresses share one suffix.
    """

    def sum_counts(
        df: DataFrame, *group_cols: Column | str, weight: Column = lit(1)
    ) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            *[F.sum(weight * col(name)).alias(name) for name in ("labelled", "bad")]
        )

    host_counts = labels.groupBy("host").agg(
        count("bad").alias("labelled"), count_if("bad").alias("bad")
    )
    with workspace(labels.sparkSession, "reputation") as store:
        level_counts = {
            "site": store(
                sum_counts(host_counts, _extract_site().alias("site")).withColumns(
                    _ancestors(suffixes)
                )
            )
        }
        for depth in range(len(LEVELS) - 1, 0, -1):
            level_counts[LEVELS[depth - 1]] = sum_counts(
                level_counts[LEVELS[depth]],
                *LEVELS[:depth],
                weight=_effective_sample_weight(),
            )

        uniform_prior = {"alpha": col("bad") + 1.0, "weight": col("labelled") + 2.0}
        posterior = level_counts["all"].withColumns(uniform_prior)
        for parent_level, level in pairwise(LEVELS):
            parents = posterior.select(
                parent_level,
                struct("labelled", "bad", "alpha", "weight").alias("parent"),
            )
            posterior = _with_beta_posterior(
                store(
                    prepare_for_skew_join(level_counts[level]).join(
                        prepare_for_skew_join(parents), parent_level
                    )
                )
            )
        mean = col("alpha") / col("weight")
        lower_bound = _beta_lower_bound(mean, col("weight"), confidence)
        return stored(
            posterior.select(
                "site", mean.alias("bad_share"), lower_bound.alias("bad_share_bound")
            )
        )


def _effective_sample_weight() -> Column:
    """Return a child's per-page weight in its parent's counts, so that one large host cannot dominate a domain."""
    return 1 / (1 + INTRACLASS_CORRELATION * greatest(col("labelled") - 1, lit(0)))


def _with_beta_posterior(children: DataFrame) -> DataFrame:
    """Add each child's beta posterior as `alpha` and `weight` (alpha + beta).

    The prior is the parent's leave-one-out posterior, and its strength never exceeds that posterior's weight.
    """
    leave_one_out_alpha = col("parent.alpha") - _effective_sample_weight() * col("bad")
    leave_one_out_weight = col("parent.weight") - _effective_sample_weight() * col(
        "labelled"
    )
    prior_weight = 1 / (
        1 / leave_one_out_weight + 1 / _estimate_prior_strength(children)
    )
    alpha = col("bad") + prior_weight * leave_one_out_alpha / leave_one_out_weight
    return children.withColumns(
        {"alpha": alpha, "weight": col("labelled") + prior_weight}
    )


def _estimate_prior_strength(children: DataFrame) -> float:
    """Estimate alpha + beta of a level's beta-binomial by the method of moments.

    The variance of siblings around their pooled share is sampling variance plus overdispersion proportional to
    the intraclass correlation, which is 1 / (alpha + beta + 1).
    """
    page_count = col("labelled")
    parent = col("parent")
    mean = parent["alpha"] / parent["weight"]
    effective_size = _effective_sample_weight() * page_count
    observed_variance = (
        effective_size
        * (col("bad") / page_count - parent["bad"] / parent["labelled"]) ** 2
    )
    sampling_variance = (
        _effective_sample_weight()
        * mean
        * (1 - mean)
        * (1 - effective_size / parent["labelled"])
    )
    correlation = try_divide(
        F.sum(observed_variance - sampling_variance),
        F.sum(sampling_variance * (page_count - 1)),
    )
    rho = children.filter(page_count > 0).agg(F.round(correlation, 9)).first()[0] or 0.0
    return (
        min(max(1 / rho - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)
        if rho > 0
        else STRONGEST_PRIOR
    )


def _beta_lower_bound(mean: Column, weight: Column, confidence: float) -> Column:
    """Approximate a lower beta quantile via the arcsine square root transform, which is nearly normal for any mean."""
    angle = asin(sqrt(mean)) - NormalDist().inv_cdf(confidence) / (2 * sqrt(weight))
    return sin(greatest(angle, lit(0.0))) ** 2


def _extract_host(url: Column) -> Column:
    return coalesce(lower_ascii(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)), lit(""))


def _extract_site() -> Column:
    return regexp_replace(substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")


def _ancestors(suffixes: Collection[str]) -> dict[str, Column]:
    site = col("site")

    def extract_suffix(extra_labels: int, ip_value: Column) -> Column:
        result = when(site.rlike(IP_ADDRESS_PATTERN), ip_value)
        for label_count in sorted(
            {suffix.count(".") + 1 for suffix in suffixes}, reverse=True
        ):
            is_listed = substring_index(site, ".", -label_count).isin(list(suffixes))
            result = result.when(
                is_listed, substring_index(site, ".", -label_count - extra_labels)
            )
        result = result.when(
            site.rlike(COUNTRY_SUFFIX_PATTERN),
            substring_index(site, ".", -2 - extra_labels),
        )
        return result.otherwise(substring_index(site, ".", -1 - extra_labels))

    return {
        "all": lit(0),
        "suffix": extract_suffix(0, lit("[address]")),
        "domain": extract_suffix(1, site),
    }


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the highest-priority matching rule, or null if none matches."""
    best_match = when(lit(False), lit(None).cast("struct<rule string, verdict string>"))
    for rule in sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    ):
        matches_host = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(
            matches_host & col("path").startswith(rule.path), rule_struct
        )
    return best_match
