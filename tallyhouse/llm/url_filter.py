"""Allow or block URLs by explicit rules and host reputation, using only DataFrame functions.

A host's share of bad pages has a beta prior centred on the estimate for its registered domain. The domain estimate is
in turn shrunk towards its public suffix, and the suffix towards the global mean. Each level's prior strength is
estimated from the variance between its members. This avoids blocking a host over one or two bad pages, while a new
host in a bad domain is still blocked.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import scratch_tables, materialise
from tallyhouse.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"
HOST_LEVELS = ["suffix", "domain", "host"]

# Common multi-label public suffixes. Every top-level domain also counts as a suffix.
PUBLIC_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "com.au",
    "com.br",
    "com.cn",
    "gov.uk",
    "org.uk",
)

# Prior strength as a pseudo-count of pages. The default applies when there is no data to estimate it from.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 1000.0
DEFAULT_STRENGTH = 10.0

MARKUP_PATTERN = (
    r"(?is)<script\b.*?(?:</script>|\z)|<style\b.*?(?:</style>|\z)|<[^<>]*+>"
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    max_bad_share: float = 0.5,
    confidence_z: float = 1.645,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Classify each row of ``pages`` (page_id, url) as allowed or blocked, using ``rules`` and ``labels`` (url, bad).

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked when the
    lower posterior bound on its host's share of bad pages (``confidence_z`` standard errors below the mean) exceeds
    ``max_bad_share``. Returns ``page_id``, ``host``, ``path``, ``rule`` (nullable), ``verdict``, and the host's
    ``n_labelled`` page count, posterior ``bad_share`` and ``lower_bound``. Other input columns are ignored.

    A null URL, or one without ``://``, gets an empty host and path and is scored as the empty host. URL length is
    unlimited. Rows are classified independently of their ids, so duplicates are preserved. Every non-null label counts.
    Empty ``pages`` yields an empty result, and without labels only rules can block a page.
    """
    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    reputation = compute_host_reputation(
        parsed, labels, confidence_z=confidence_z, public_suffixes=public_suffixes
    )
    scored = lookup(
        parsed, reputation, ["host"], salt_by=["page_id", "path"]
    ).withColumn("fit", _longest_matching_rule(rules))
    reputation_verdict = F.when(F.col("lower_bound") > max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("fit.verdict", reputation_verdict).alias("verdict")
    return scored.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict,
        "n_labelled",
        "bad_share",
        "lower_bound",
    )


def compute_host_reputation(
    hosts: DataFrame,
    labels: DataFrame,
    *,
    confidence_z: float = 1.645,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Compute the posterior for each ``host`` in ``hosts`` or ``labels``, along with its ``domain`` and ``suffix``."""
    host_labels = labels.select(
        url_host("url").alias("host"), F.col("bad").cast("boolean")
    )
    all_hosts = host_labels.unionByName(hosts.select("host"), allowMissingColumns=True)
    counts = all_hosts.groupBy("host").agg(
        F.count("bad").alias("n"), F.count_if("bad").alias("n_bad")
    )
    with scratch_tables(hosts.sparkSession) as save_scratch:
        counts = save_scratch(
            counts.withColumns(
                _extract_domain_and_suffix(F.col("host"), public_suffixes)
            ).withColumn("all", F.lit(0))
        )
        sum_exprs = [F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")]
        nodes = (
            counts.groupBy("all")
            .agg(*sum_exprs)
            .withColumn("mean", (F.col("n_bad") + 1) / (F.col("n") + 2))
        )
        keys = ["all"]
        for level in HOST_LEVELS:
            parents = nodes.selectExpr(
                *keys, "n AS parent_n", "n_bad AS parent_bad", "mean AS prior_mean"
            )
            children = save_scratch(
                lookup(
                    counts.groupBy(*keys, level).agg(*sum_exprs),
                    parents,
                    keys,
                    salt_by=[level],
                )
            )
            prior_strength = estimate_prior_strength(children)
            weight = F.col("n") + prior_strength
            mean = (F.col("n_bad") + prior_strength * F.col("prior_mean")) / weight
            nodes, keys = children.withColumns({"mean": mean, "weight": weight}), [
                *keys,
                level,
            ]
        lower_bound = _wilson_lower_bound(
            F.col("mean"), F.col("weight"), confidence_z
        ).alias("lower_bound")
        return materialise(
            nodes.select(
                *HOST_LEVELS,
                F.col("n").alias("n_labelled"),
                F.col("mean").alias("bad_share"),
                lower_bound,
            )
        )


def estimate_prior_strength(children: DataFrame) -> float:
    """Estimate the beta prior's ``alpha + beta`` for one level by the method of moments, pooled over all parents.

    Under the beta-binomial model, the chi-square statistic of children around their parents' shares exceeds its
    degrees of freedom in proportion to ``1 / (strength + 1)``.
    """
    informative = children.where(
        "n > 0 AND n < parent_n AND parent_bad > 0 AND parent_bad < parent_n"
    )
    n = F.col("n")
    parent_share = F.col("parent_bad") / F.col("parent_n")
    dof = 1 - n / F.col("parent_n")
    chi_square = (F.col("n_bad") - n * parent_share) ** 2 / (
        n * parent_share * (1 - parent_share)
    )
    excess, scale = informative.agg(
        F.sum(chi_square - dof), F.sum((n - 1) * dof)
    ).first()
    if not scale:
        return DEFAULT_STRENGTH
    return (
        min(max(scale / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess > 0
        else MAX_STRENGTH
    )


def label_pages(pages: DataFrame, max_noise_share: float = 0.05) -> DataFrame:
    """Generate heuristic labels (url, bad) for an unlabelled crawl from each page's full ``html``.

    A page is bad if it has no visible text, or if symbols and exclamation marks exceed ``max_noise_share`` of that
    text. Pages with null ``html`` get a null label.
    """
    visible_text = F.regexp_replace(
        F.regexp_replace("html", MARKUP_PATTERN, ""), r"&(?!amp;)#?\w{1,8};", "_"
    )
    page_texts = pages.select("url", F.trim(visible_text).alias("shown"))
    n_chars = F.length("shown")
    n_noise_chars = n_chars - F.length(F.regexp_replace("shown", r"[#*$%&|!]+", ""))
    return page_texts.select(
        "url",
        ((n_chars == 0) | (n_noise_chars > max_noise_share * n_chars)).alias("bad"),
    )


def url_host(url_col: str) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    host = F.regexp_extract(F.coalesce(url_col, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url_col: str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url_col, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def _extract_domain_and_suffix(
    host: Column, public_suffixes: Sequence[str]
) -> dict[str, Column]:
    """Extract the registered domain and public suffix, ignoring userinfo and port. An IP address is its own domain."""
    hostname = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    is_ip = hostname.rlike(r"\A(\[.*|[\d.]*)\z")
    suffix_depth = F.lit(1)
    for depth in sorted({suffix.count(".") + 1 for suffix in public_suffixes}):
        candidates = [
            suffix for suffix in public_suffixes if suffix.count(".") + 1 == depth
        ]
        suffix_depth = F.when(
            F.substring_index(hostname, ".", -depth).isin(candidates), depth
        ).otherwise(suffix_depth)
    suffix, domain = (
        F.call_function("substring_index", hostname, F.lit("."), -suffix_depth - extra)
        for extra in (0, 1)
    )
    return {
        "suffix": F.when(is_ip, "").otherwise(suffix),
        "domain": F.when(is_ip, hostname).otherwise(domain),
    }


def _wilson_lower_bound(mean: Column, weight: Column, z: float) -> Column:
    """Approximate a lower beta quantile with the Wilson score bound, which accounts for skew and stays positive."""
    scaled_z_sq = z * z / (weight + 1)
    return (
        mean
        + scaled_z_sq / 2
        - F.sqrt(scaled_z_sq * (mean * (1 - mean) + scaled_z_sq / 4))
    ) / (1 + scaled_z_sq)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dot_prefixed_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dot_prefixed_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<rule:string, verdict:string>"))
