"""Filter URLs by explicit rules, falling back to the host's empirical-Bayes reputation when no rule matches.

The model is hierarchical: a host's bad-page rate is beta-distributed around its registered domain's rate, the domain's
around its suffix's, and the suffix's around the crawl-wide rate. Each level's dispersion is estimated from the labelled
pages. A host with few labels is shrunk toward related hosts, while one with many is scored mostly on its own pages.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from gaugeloom.llm.beta import beta_quantile
from gaugeloom.llm.frames import columns_except, skew_aware_join
from gaugeloom.session import checkpoint, ship_package

# Second-level labels under which many countries register domains, as in co.uk or com.br.
REGISTRY_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gouv",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)

# Each level's intra-class correlation is clamped to this range, so that no prior has infinite or zero weight.
_DISPERSION_RANGE = (1e-4, 0.9)
_DEFAULT_DISPERSION = 0.5


class UrlRule(NamedTuple):
    """Matches a host and all its subdomains, for paths that start with `path`. `verdict` is allow or block."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, with A-Z lowercased. Empty if there is none."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is none."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = (),
    credit: float = 1,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `bad_rate`, `bad_rate_bound` and `verdict` to each page.

    The longest matching rule applies, with ties broken by list order. If no rule matches, a page is blocked when its
    host's bad rate exceeds `max_bad_rate` with the given posterior `confidence`. `labels` (url, bad) holds the
    labelled pages; see `compute_host_reputation`.

    Null and malformed URLs get an empty host and path, and are scored together as one host. URLs are never
    truncated. Duplicate pages are preserved, and empty input returns no rows. Existing columns with the added
    names are replaced.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is allow or block")
    added_columns = ["host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"]
    parsed = pages.select(
        struct(*columns_except(pages, added_columns)).alias("page"),
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    reputation = compute_host_reputation(
        pages, labels, confidence, suffixes, credit
    ).filter("n_pages > 0")
    reputation = checkpoint(
        reputation.selectExpr(
            "host", "n_pages AS key_rows", "bad_rate", "bad_rate_bound"
        )
    )
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return (
        skew_aware_join(parsed, reputation, "host", spread_by=["path"])
        .withColumn("fitting", _longest_matching_rule(rules))
        .withColumns(
            {
                "rule": col("fitting.name"),
                "verdict": coalesce("fitting.verdict", reputation_verdict),
            }
        )
        .select("page.*", *added_columns)
    )


def compute_host_reputation(
    pages: DataFrame,
    labels: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = (),
    credit: float = 1,
) -> DataFrame:
    """Return one row per host in either input, with its domain, suffix, counts, posterior `bad_rate` and lower bound.

    Every row of `labels` (url, bad) counts unless `bad` is null. With no labels, all rates are 0.5 and the bounds are
    near zero. The bound is the `1 - confidence` quantile of the beta posterior after adding `credit` good pages as a
    pseudo-count. Without it, priors concentrated near 0 and 1 would block a host because of just two bad pages, or
    because of its only labelled sibling.

    A host's suffix is its last DNS label, or its last two if those are one of the REGISTRY_LABELS and a country code,
    or are listed in `suffixes`.
    """
    crawled = pages.selectExpr("url", "1 AS n_pages", "0 AS n", "0 AS n_bad")
    labelled = labels.filter("bad IS NOT NULL").selectExpr(
        "url", "0 AS n_pages", "1 AS n", "int(boolean(bad)) AS n_bad"
    )
    sums = [F.sum(name).alias(name) for name in ("n_pages", "n", "n_bad")]
    hosts = (
        crawled.unionByName(labelled)
        .groupBy(url_host(col("url")).alias("host"))
        .agg(*sums)
    )
    hosts = checkpoint(_with_domain_and_suffix(hosts, suffixes))
    n_children = F.count("*").alias("n_children")
    domain_counts = hosts.groupBy("domain", "suffix").agg(*sums, n_children)
    suffix_counts = domain_counts.groupBy("suffix", lit("all").alias("crawl")).agg(
        *sums, n_children
    )
    crawl_counts = (
        suffix_counts.groupBy("crawl")
        .agg(*sums, n_children)
        .selectExpr("*", "1D AS prior_bad", "2D AS prior_n")
    )
    hosts = _with_priors(
        hosts,
        _with_priors(
            domain_counts, _with_priors(suffix_counts, crawl_counts, "crawl"), "suffix"
        ),
        "domain",
    )

    @arrow_udf("double")
    def lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantile(1 - confidence, alpha.to_numpy(), beta.to_numpy())
        )

    ship_package(pages.sparkSession)
    alpha = expr("prior_bad + n_bad")
    beta = expr("prior_n - prior_bad + (n - n_bad)")
    rate = alpha / (alpha + beta)
    bound = lower_bound(alpha, beta + credit)
    counts = ["n_pages", col("n").alias("n_labelled"), "n_bad"]
    return hosts.select(
        "host",
        "domain",
        "suffix",
        *counts,
        rate.alias("bad_rate"),
        bound.alias("bad_rate_bound"),
    )


def label_junk_pages(
    pages: DataFrame, min_chars: int = 100, max_noise: float = 0.15
) -> DataFrame:
    """Derive heuristic labels (url, bad) for an unlabelled crawl from each page's `html`. Null HTML gives a null label.

    A page is bad if it has fewer than `min_chars` visible characters, or capitals and symbols exceed `max_noise` of them.
    """
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^>]*+>?|\s++"
    visible_text = pages.select(
        "url", explode(array(regexp_replace("html", markup_pattern, ""))).alias("shown")
    )
    n_noisy = length(regexp_replace("shown", r"[^A-Z!#$%&*+=@^_|~]++", ""))
    n_visible = length("shown")
    return visible_text.select(
        "url",
        ((n_visible < min_chars) | (n_noisy > max_noise * n_visible)).alias("bad"),
    )


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the registered `domain` and `suffix`, ignoring userinfo and port. An IP address is its own domain."""
    hostname = regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    is_ip = hostname.rlike(r"^([0-9.]*|\[.*\])$")
    last_two = substring_index(hostname, ".", -2)
    registry_pattern = rf"^({'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}$"
    n_suffix_labels = when(
        last_two.rlike(registry_pattern) | last_two.isin(list(suffixes)), 2
    ).otherwise(1)

    def last_labels(count: Column) -> Column:
        return call_function("substring_index", hostname, lit("."), -count)

    domain = when(is_ip, hostname).otherwise(last_labels(n_suffix_labels + 1))
    return hosts.withColumns(
        {
            "domain": domain,
            "suffix": when(is_ip, "").otherwise(last_labels(n_suffix_labels)),
        }
    )


def _with_priors(children: DataFrame, parents: DataFrame, join_key: str) -> DataFrame:
    """Add a beta prior to each child, as `prior_bad` bad pages out of `prior_n`, based on its parent and siblings.

    The child's own pages are subtracted from the parent's posterior to avoid double counting. The prior's variance
    combines the remaining uncertainty about the parent (`doubt`) with the level's method-of-moments dispersion.
    """
    posterior_exprs = ["prior_bad + n_bad AS parent_bad", "prior_n + n AS parent_n"]
    joined = skew_aware_join(
        children,
        checkpoint(
            parents.selectExpr(join_key, "n_children AS key_rows", *posterior_exprs)
        ),
        join_key,
    )
    leave_one_out_exprs = [
        "(parent_bad - n_bad) / (parent_n - n) AS mean",
        "1 / (parent_n - n + 1) AS doubt",
    ]
    joined = joined.selectExpr(*children.columns, *leave_one_out_exprs)
    excess_variance = (
        "sum(pow(n_bad / n - mean, 2) - mean * (1 - mean) * (1 + (n - 1) * doubt) / n)"
    )
    max_excess_variance = "sum(mean * (1 - mean) * (n - 1) * (1 - doubt) / n)"
    estimate = (
        joined.filter("n > 1")
        .selectExpr(f"try_divide({excess_variance}, {max_excess_variance})")
        .first()[0]
    )
    low, high = _DISPERSION_RANGE
    dispersion = (
        _DEFAULT_DISPERSION if estimate is None else min(max(estimate, low), high)
    )
    prior_n = f"(1 / (doubt + (1 - doubt) * {dispersion}) - 1)"
    return joined.selectExpr(
        *children.columns, f"mean * {prior_n} AS prior_bad", f"{prior_n} AS prior_n"
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
