"""Allow or block URLs by rule, falling back to an empirical Bayes host reputation.

The model is hierarchical: a host's share of bad pages is beta-distributed around that of its
registered domain, the domain's around that of its suffix, and the suffix's around the global share.
The prior strength is estimated from the data at each level. As a result, a single bad page does not
block a host, and a new host under a bad domain starts with a poor reputation. Page counts are
pre-aggregated per host before any shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise, product
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    substring_index,
    translate,
    when,
)

from packcast.operators.skew import salted_join
from packcast.runtime import broadcast_if_small, create_local_df, stored

# Common second-level labels under country-code TLDs, and hosts that give each customer a subdomain.
SECOND_LEVEL_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)
SHARED_HOSTS = ("blogspot.com", "github.io", "wordpress.com")

# Approximates the Public Suffix List. Load the real one with :func:`read_suffix_list` if available.
DEFAULT_SUFFIXES = (
    *(
        "{}.{}{}".format(*parts)
        for parts in product(SECOND_LEVEL_LABELS, *[ascii_lowercase] * 2)
    ),
    *SHARED_HOSTS,
)

_HIERARCHY_LEVELS = ("site", "domain", "suffix", "web")
_QUANTILES_PER_BLOCK = 512


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class ReputationConfig:
    """Settings for host reputation scoring.

    A host is blocked if its share of bad pages exceeds ``max_bad_share`` with the given
    ``confidence``. The prior strength is clamped between ``min_strength`` and ``max_strength``
    labelled pages, so enough evidence always outweighs the prior.

    ``suffixes`` are public suffixes of any depth in Public Suffix List syntax, including ``*.`` and
    ``!``. Exception rules take precedence, then the longest match. If none matches, the host's last
    label is used.
    """

    max_bad_share: float = 0.5
    confidence: float = 0.95
    min_strength: float = 2.0
    max_strength: float = 200.0
    suffixes: tuple[str, ...] = field(default=DEFAULT_SUFFIXES, repr=False)


def read_suffix_list(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Read the rules from a file in Public Suffix List format, for :class:`ReputationConfig`."""
    rules = (
        spark.read.text(path)
        .select(regexp_substr("value", lit(r"^(?!//)\S+")))
        .dropna()
    )
    return tuple(rule for (rule,) in rules.collect())


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[Rule] = (),
    config: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and reputation.

    The longest matching rule applies, and block rules win ties. ``labelled_pages`` holds the
    ``url`` and ``bad`` flag of each labelled page; see :func:`host_reputation`.

    A null URL, or one without ``://``, has an empty host and path. It matches no rule, and all such
    pages share one reputation. Duplicate pages are each classified, URLs may be of any length, and
    empty input gives an empty result. Other columns are ignored.
    """
    host = col("host")
    path = col("path")
    url = col("url")
    parsed = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            lit([rule.name, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    ]
    matched_rule = coalesce(*rule_matches, lit(None).cast("array<string>"))
    reputations = stored(host_reputation(pages, labelled_pages, config))
    scored = salted_join(
        parsed.withColumn("site", _normalize_host(host)),
        reputations,
        ["site"],
        "page_id",
    )
    reputation_verdict = when(col("bad_share_bound") > config.max_bad_share, "block")
    return scored.select(
        *parsed.columns,
        matched_rule[0].alias("rule"),
        coalesce(matched_rule[1], reputation_verdict, lit("allow")).alias("verdict"),
        *("n_labelled", "bad_share", "bad_share_bound"),
    )


def host_reputation(
    pages: DataFrame,
    labelled_pages: DataFrame,
    config: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Return one row per ``site`` (host without userinfo, port or trailing dot) in either input.

    ``bad_share`` is the posterior mean and ``bad_share_bound`` its lower credible bound. Rows with
    a null ``bad`` label are not counted, and labels are not deduplicated. With no labels, every
    site has a share of 0.5 and a bound close to 0.
    """
    site = _normalize_host(url_host(col("url"))).alias("site")
    bad = col("bad").cast("boolean")
    all_pages = labelled_pages.select(site, bad).unionByName(
        pages.select(site), allowMissingColumns=True
    )
    counts = all_pages.groupBy("site").agg(
        count("bad").alias("n"), count_if("bad").alias("n_bad")
    )
    level_counts = {"site": stored(_with_ancestors(counts, config.suffixes))}
    strengths = {}
    for parent_index, (level, parent) in enumerate(pairwise(_HIERARCHY_LEVELS), 1):
        strengths[level] = _estimate_prior_strength(level_counts[level], parent, config)
        n, n_bad = _effective_counts(strengths[level])
        grouped = level_counts[level].groupBy(*_HIERARCHY_LEVELS[parent_index:])
        level_counts[parent] = stored(
            grouped.agg(F.sum(n).alias("n"), F.sum(n_bad).alias("n_bad"))
        )

    posterior = level_counts["web"].selectExpr(
        "web", "n_bad + 1 as alpha", "n - n_bad + 1 as beta"
    )
    for parent, level in pairwise(reversed(_HIERARCHY_LEVELS)):
        parent_posterior = posterior.select(parent, "alpha", "beta")
        posterior = _with_posterior(
            salted_join(level_counts[level], parent_posterior, [parent], level),
            strengths[level],
        )
    return posterior.select(
        "site",
        col("n").alias("n_labelled"),
        (col("alpha") / (col("alpha") + col("beta"))).alias("bad_share"),
        _credible_lower_bound(1 - config.confidence).alias("bad_share_bound"),
    )


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Compute beta distribution quantiles by integrating the log-odds density on a grid."""
    alpha, beta = alpha[:, None], beta[:, None]
    std_dev = np.sqrt(1 / alpha + 1 / alpha**2 + 1 / beta + 1 / beta**2)
    # The grid is dense near the mode and extends twenty standard deviations on either side.
    edges = np.log(alpha / beta) + std_dev * np.sinh(np.linspace(-6, 6, 601)) / 10
    log_odds = (edges[:, 1:] + edges[:, :-1]) / 2
    log_density = alpha * log_odds - (alpha + beta) * np.logaddexp(0, log_odds)
    mass = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.diff(edges)
    mass /= mass.sum(axis=1, keepdims=True)
    cdf = np.cumsum(mass, axis=1)
    rows = np.arange(len(mass))
    bins = (cdf >= probability).argmax(axis=1)
    excess = (cdf[rows, bins] - probability) / mass[rows, bins]
    quantile = edges[rows, bins + 1] - excess * np.diff(edges)[rows, bins]
    return np.exp(-np.logaddexp(0, -quantile))


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)


def _normalize_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _with_ancestors(sites: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``domain``, ``suffix`` and the root level ``web``. An IP address is its own domain."""
    site = col("site")
    is_ip_address = col("site").rlike(r"\A([0-9.]+|\[.*\])\z")
    suffix, domain = (
        expr(f"substring_index(site, '.', -n_labels - {extra})") for extra in (0, 1)
    )
    ancestors = {
        "domain": when(is_ip_address, site).otherwise(domain),
        "suffix": when(is_ip_address, "").otherwise(suffix),
        "web": lit(""),
    }
    hierarchy = (
        _with_suffix_length(sites, suffixes).withColumns(ancestors).drop("n_labels")
    )
    # Include the suffix in the domain key so that unusual hosts cannot give a domain two parents.
    return hierarchy.withColumn("domain", concat_ws("/", "suffix", "domain"))


def _with_suffix_length(sites: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``n_labels`` by joining each site's suffixes, up to the deepest rule, to the rules."""
    lowercased = map(str.lower, suffixes)
    rules = [
        (rule.lstrip("!*."), rule.startswith("!"), rule.count(".") + 1)
        for rule in lowercased
    ]
    schema = "ending string, is_exception boolean, depth int"
    rules_df = broadcast_if_small(create_local_df(sites.sparkSession, rules, schema))
    depths = range(1, max((depth for *_, depth in rules), default=1) + 1)
    candidate_suffixes = explode(
        array(*(substring_index("site", ".", -depth) for depth in depths))
    )
    matches = sites.withColumn("ending", candidate_suffixes).join(
        rules_df, "ending", "left"
    )
    exception_depth = F.max(when(col("is_exception"), col("depth") - 1))
    n_labels = coalesce(exception_depth, F.max("depth"), lit(1)).alias("n_labels")
    return matches.groupBy(sites.columns).agg(n_labels)


def _estimate_prior_strength(
    children: DataFrame, parent: str, config: ReputationConfig
) -> float:
    """Estimate the prior's ``alpha + beta`` from the variance between and within siblings.

    Uses the ANOVA estimator of the intraclass correlation (Ridout et al. 1999). A few siblings can
    agree by chance, so the estimate is capped at the between-sibling degrees of freedom.
    """
    parent_stats = (
        children.where("n > 0")
        .groupBy(parent)
        .agg(
            count("*").alias("k"),
            expr("sum(double(n)) as total"),
            expr("sum(double(n_bad)) as bad"),
            expr("sum(pow(n, 2)) as sizes"),
            expr("sum(pow(n_bad, 2) / n) as fitted"),
        )
    )
    n_contrasts, ms_between, ms_within, group_size = parent_stats.selectExpr(
        "coalesce(sum(k - 1), 0)",
        "try_divide(sum(fitted - bad * bad / total), sum(k - 1))",
        "try_divide(sum(bad - fitted), sum(total - k))",
        "try_divide(sum(total - sizes / total), sum(k - 1))",
    ).first()
    strength = min(n_contrasts, config.max_strength)
    if ms_between is not None and ms_within is not None and ms_between > ms_within:
        strength = min(strength, group_size * ms_within / (ms_between - ms_within))
    return float(max(strength, config.min_strength))


def _effective_counts(strength: float) -> tuple[Column, Column]:
    """Return a child's effective counts for its parent. They saturate so no huge host dominates."""
    weight = (strength + 1) / (strength + col("n"))
    return col("n") * weight, col("n_bad") * weight


def _with_posterior(children: DataFrame, strength: float) -> DataFrame:
    """Replace the parent's ``alpha`` and ``beta`` on each row with the child's posterior.

    The child's evidence is first subtracted from the parent to avoid double counting. The remaining
    uncertainty about the parent weakens the prior.
    """
    child_n, child_n_bad = _effective_counts(strength)
    leave_one_out_n = col("alpha") + col("beta") - child_n
    mean = least(
        greatest((col("alpha") - child_n_bad) / leave_one_out_n, lit(1e-6)),
        lit(1 - 1e-6),
    )
    prior_n = strength * leave_one_out_n / (strength + leave_one_out_n + 1)
    alpha = prior_n * mean + col("n_bad")
    beta = prior_n * (1 - mean) + col("n") - col("n_bad")
    return children.withColumns({"alpha": alpha, "beta": beta})


def _credible_lower_bound(probability: float) -> Column:
    def lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        unique_params, inverse_indices = np.unique(
            np.array([alpha, beta]), axis=1, return_inverse=True
        )
        blocks = np.array_split(
            unique_params, unique_params.shape[1] // _QUANTILES_PER_BLOCK + 1, axis=1
        )
        bounds = np.concatenate(
            [beta_quantile(*block, probability) for block in blocks]
        )
        return pa.array(bounds[inverse_indices.ravel()])

    return arrow_udf(lower_bound, "double")("alpha", "beta")
