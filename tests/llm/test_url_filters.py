import math
from collections import defaultdict

import numpy as np
import pytest

from gaugeloom.llm.beta import beta_quantile
from gaugeloom.llm.queries import URL_RULES
from gaugeloom.llm.url_filters import (
    UrlRule,
    filter_urls,
    compute_host_reputation,
    label_junk_pages,
)
from tests.llm.support import collect_by_key
from tests.support import rows

# All hostnames in this module are synthetic.


def make_labelled_pages(spark, counts):
    """Build a DataFrame of labelled pages from a mapping of host to (bad, good) page counts."""
    pages = [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, n_good) in counts.items()
        for i in range(n_bad + n_good)
    ]
    return spark.createDataFrame([*pages, (None, None)], "url string, bad boolean")


def test_applies_longest_matching_rule_and_falls_back_to_reputation(spark):
    expected = {
        "https://WWW.Example.com/en/a?x=/b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/fr/://y.com/": ("net", "/fr/://y.com/", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://unseen.spam.org/": ("unseen.spam.org", "/", None, "block"),
        "http://unlucky.site0.org/": ("unlucky.site0.org", "/", None, "allow"),
        "http://spam.com/": ("spam.com", "/", "com/", "allow"),
    }
    counts = {
        f"h{host}.site{site}.org": (host % 2, 20)
        for site in range(8)
        for host in range(10)
    }
    counts |= {f"h{host}.spam.org": (60, 0) for host in range(10)}
    counts |= {"unlucky.site0.org": (1, 0), "spam.com": (50, 0)}
    pages = spark.createDataFrame(
        [(url, "mine", "mine") for url in expected],
        "url string, host string, page string",
    )
    actual = collect_by_key(
        filter_urls(pages, make_labelled_pages(spark, counts), URL_RULES), "url"
    )
    assert {
        url: (row.host, row.path, row.rule, row.verdict) for url, row in actual.items()
    } == expected
    assert (
        actual["http://unlucky.site0.org/"].bad_rate < 0.5
        and actual[None].page == "mine"
    )


def test_allows_host_with_enough_good_pages_despite_bad_domain_reputation(spark):
    counts = {f"h{host}.spam.org": (60, 0) for host in range(10)} | {
        "honest.spam.org": (0, 20)
    }
    pages = spark.createDataFrame(
        [("http://honest.spam.org/",), ("http://h0.spam.org/",)], "url string"
    )
    verdicts_df = filter_urls(pages, make_labelled_pages(spark, counts))
    assert rows(verdicts_df, "host", "verdict") == [
        ("h0.spam.org", "block"),
        ("honest.spam.org", "allow"),
    ]


def test_shrinkage_reduces_mse_and_lower_bound_has_expected_coverage(spark):
    rng, true_rates = np.random.default_rng(0), {}
    for site, rate in enumerate(rng.beta(2, 4, 40)):
        true_rates |= {
            f"h{n}.site{site}.co.uk": rng.beta(30 * rate, 30 * (1 - rate))
            for n in range(12)
        }
    counts = {
        host: (n_bad := int(rng.binomial(6, rate)), 6 - n_bad)
        for host, rate in true_rates.items()
    }
    unlabelled_df = spark.createDataFrame(
        [("http://10.0.0.1:80/",), ("http://me@www.shop.org.:8080/",)], "url string"
    )
    reputations = collect_by_key(
        compute_host_reputation(unlabelled_df, make_labelled_pages(spark, counts)),
        "host",
    )
    shrinkage_mse = np.mean(
        [(reputations[host].bad_rate - rate) ** 2 for host, rate in true_rates.items()]
    )
    assert shrinkage_mse < 0.4 * np.mean(
        [(counts[host][0] / 6 - rate) ** 2 for host, rate in true_rates.items()]
    )
    assert (
        0.9
        <= np.mean(
            [
                reputations[host].bad_rate_bound <= rate
                for host, rate in true_rates.items()
            ]
        )
        < 1
    )
    ancestors = [
        reputations[host][1:3]
        for host in ("h0.site0.co.uk", "10.0.0.1:80", "me@www.shop.org.:8080")
    ]
    assert ancestors == [
        ("site0.co.uk", "co.uk"),
        ("10.0.0.1", ""),
        ("shop.org", "org"),
    ]


@pytest.mark.parametrize("share", [0.05, 0.5, 0.99])
def test_beta_quantile_inverts_binomial_tail_and_matches_closed_forms(share):
    a, b = np.array([(1, 1), (2, 9), (30, 4), (300, 500)]).T
    for x, k_min, n in zip(
        beta_quantile(share, a, b), a.tolist(), (a + b - 1).tolist()
    ):
        assert sum(
            math.comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(k_min, n + 1)
        ) == pytest.approx(share)
    expected = [math.sin(math.pi * share / 2) ** 2, share**5, 0.25]
    assert beta_quantile(
        share, np.array([0.5, 0.2, 1e8]), np.array([0.5, 1, 3e8])
    ) == pytest.approx(expected, rel=3e-4)


def test_host_reputation_matches_three_level_reference_implementation(spark):
    rng, counts = np.random.default_rng(1), {}
    for suffix, base_rate in (("com", 0.1), ("org", 0.3), ("co.il", 0.7)):
        for site, rate in enumerate(rng.beta(4 * base_rate, 4 * (1 - base_rate), 6)):
            for host, n in enumerate(rng.integers(1, 30, 4).tolist()):
                n_bad = int(
                    rng.binomial(n, rng.beta(9 * rate + 0.1, 9 * (1 - rate) + 0.1))
                )
                counts[suffix, f"site{site}", f"h{host}"] = np.array([n_bad, n - n_bad])

    posteriors = {(): 1 + sum(counts.values())}
    for level in (1, 2, 3):
        nodes = defaultdict(int)
        excess_variance = 0
        max_excess_variance = 0
        priors = {}
        for path, page_counts in counts.items():
            nodes[path[:level]] += page_counts
        for path, page_counts in nodes.items():
            prior_counts = posteriors[path[:-1]] - page_counts
            n = page_counts.sum()
            mean, uncertainty = priors[path] = prior_counts[
                0
            ] / prior_counts.sum(), 1 / (prior_counts.sum() + 1)
            if n > 1:
                excess_variance += (page_counts[0] / n - mean) ** 2 - mean * (
                    1 - mean
                ) * (1 + (n - 1) * uncertainty) / n
                max_excess_variance += (
                    mean * (1 - mean) * (n - 1) * (1 - uncertainty) / n
                )
        for path, (mean, uncertainty) in priors.items():
            concentration = (
                1
                / (
                    uncertainty
                    + (1 - uncertainty)
                    * np.clip(excess_variance / max_excess_variance, 1e-4, 0.9)
                )
                - 1
            )
            posteriors[path] = concentration * np.array([mean, 1 - mean]) + nodes[path]

    labelled_df = make_labelled_pages(
        spark,
        {
            ".".join(path[::-1]): page_counts.tolist()
            for path, page_counts in counts.items()
        },
    )
    reputations = collect_by_key(
        compute_host_reputation(labelled_df, labelled_df, credit=0), "host"
    )
    for path in counts:
        row = reputations[".".join(path[::-1])]
        samples = rng.beta(*posteriors[path], 100_000)
        assert row.bad_rate == pytest.approx(
            posteriors[path][0] / posteriors[path].sum()
        )
        assert (samples < row.bad_rate_bound).mean() < 0.054 and (
            samples < row.bad_rate_bound + 1e-12
        ).mean() > 0.046


def test_rule_order_breaks_length_ties_for_very_long_url(spark):
    rules = [UrlRule("block", "a.org", "/xy/"), UrlRule("allow", "b.a.org", "/x")]
    pages = spark.createDataFrame(
        [(f"http://{'w.' * 50_000}b.a.org/xy/{'z' * 500_000}",)], "url string"
    )
    for ordered_rules in (rules, rules[::-1]):
        (page,) = filter_urls(
            pages, make_labelled_pages(spark, {}), ordered_rules
        ).collect()
        assert (page.verdict, len(page.path)) == (ordered_rules[0].verdict, 500_004)


def test_labels_thin_content_and_all_caps_spam_as_junk(spark):
    pages = [
        ("fine", "<script>A={B:'</p>!!'}</script><p>" + "Some calm words. " * 20),
        ("loud", "<p>" + "BUY!! " * 50),
        ("missing", None),
        ("thin", "<p>" * 100 + "hello" + "<style" * 50_000),
    ]
    labelled_df = label_junk_pages(
        spark.createDataFrame(pages, "url string, html string")
    )
    assert rows(labelled_df) == [
        ("fine", False),
        ("loud", True),
        ("missing", None),
        ("thin", True),
    ]
