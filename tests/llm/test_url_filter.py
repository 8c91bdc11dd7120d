"""Tests for URL parsing and rules against SQL and examples, and host reputation on synthetic crawls with known rates."""

import numpy as np
import pytest

from scorefold.llm import jobs
from scorefold.llm.beta_quantile import with_beta_quantile
from scorefold.llm.definitions import MATCHING_URL_RULES_SQL
from scorefold.llm.url_filter import filter_urls, estimate_prior_strength
from scorefold.operators.relational import create_small_df
from tests.llm.support import collect_by_id, collect_records, with_conflicting_columns
from tests.support.rows import assert_same_rows

OUTCOME_SCHEMA = "url string, bad boolean"

URL_CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "HTTP://Blog.EXAMPLE.com/en/a?b#c": (
        "blog.example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "://net/fr/x://y#z": ("net", "/fr/x://y", "net/fr/", "block"),
    "http://ÉA.net/es/\nx": ("Éa.net", "/es/\nx", "net/es/", "block"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    "http://10.0.0.1/"
    + "x" * 100_000: ("10.0.0.1", "/" + "x" * 100_000, None, "allow"),
}


def make_pages_df(spark, urls):
    return create_small_df(spark, list(enumerate(urls)), "page_id long, url string")


def make_labelled_urls(host, n_bad, n_good):
    return [(f"https://{host}/", True)] * n_bad + [(f"https://{host}/", False)] * n_good


def test_parses_urls_and_applies_rules_without_labels(spark):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, URL_CASES), "host", "rule", "bad"
    )
    outcomes_df = create_small_df(spark, [], OUTCOME_SCHEMA)
    result_df = filter_urls(pages_df.union(pages_df), outcomes_df, jobs.URL_RULES)
    expected = [(page_id, *fields) for page_id, fields in enumerate(URL_CASES.values())]
    assert_same_rows(result_df.select(result_df.columns[:5]), expected * 2)
    assert not collect_records(filter_urls(pages_df.limit(0), outcomes_df))


def classify_hosts(spark, hosts, outcomes):
    """Return the filter result for each host, after extending `outcomes` with twelve good domains and one junk domain."""
    outcomes += [
        row
        for site in range(12)
        for host in "abc"
        for row in make_labelled_urls(f"{host}.s{site}.co.uk", site % 3, 30)
    ]
    outcomes += [
        row
        for host in "abcd"
        for row in make_labelled_urls(f"{host}.junk.co.uk", 27, 3)
    ]
    pages_df = make_pages_df(spark, [f"https://{host}/" for host in hosts])
    rows_by_id = collect_by_id(
        filter_urls(
            pages_df,
            create_small_df(spark, outcomes, OUTCOME_SCHEMA),
            {"b.junk.co.uk/": "allow"},
        ),
        "page_id",
    )
    assert all(
        0 <= row["bad_rate_bound"] < row["bad_rate"] < 1 for row in rows_by_id.values()
    )
    return [rows_by_id[page_id] for page_id in range(len(hosts))]


def test_hosts_with_few_labels_shrink_toward_domain_rate(spark, many_partitions):
    hosts = [
        "new.junk.co.uk",
        "me@A.junk.co.uk.:8080",
        "b.junk.co.uk",
        "unlucky.s1.co.uk",
        "new.s1.co.uk",
        "new.org",
    ]
    records = classify_hosts(
        spark,
        hosts,
        [*make_labelled_urls("unlucky.s1.co.uk", 1, 0), (None, True), ("x", None)],
    )
    assert [row["verdict"] for row in records] == ["block"] * 2 + ["allow"] * 4
    assert (
        records[0]["domain"],
        records[0]["labelled_pages"],
        records[1]["labelled_pages"],
    ) == ("junk.co.uk", 0, 30)
    assert records[4]["bad_rate"] < records[3]["bad_rate"] < 0.1


def test_blocks_host_with_many_bad_labels_without_blocking_siblings(spark):
    hosts = ["hacked.s0.co.uk", "a.s0.co.uk", "new.s0.co.uk"]
    records = classify_hosts(
        spark, hosts, make_labelled_urls("hacked.s0.co.uk", 900, 100)
    )
    assert [row["verdict"] for row in records] == ["block", "allow", "allow"]


def test_recovers_known_prior_strength(spark):
    rng = np.random.default_rng(0)
    means = np.repeat([0.2, 0.5, 0.7], 1_000)
    page_counts = rng.integers(1, 60, len(means))
    bad_counts = rng.binomial(page_counts, rng.beta(20 * means, 20 * (1 - means)))
    counts_df = create_small_df(
        spark,
        np.column_stack([means, page_counts, bad_counts]).tolist(),
        "parent double, labelled double, bad double",
    )
    assert estimate_prior_strength(counts_df, ["parent"]) == pytest.approx(20, rel=0.15)


def compute_quantiles(spark, shapes, probability):
    shapes_df = create_small_df(spark, shapes, "alpha double, beta double")
    quantiles = {
        (row["alpha"], row["beta"]): row["quantile"]
        for row in collect_records(with_beta_quantile(shapes_df, probability))
    }
    return [quantiles[shape] for shape in shapes]


@pytest.mark.parametrize("probability", [0.01, 0.05, 0.5, 0.95])
def test_beta_quantile_is_accurate_for_skewed_posteriors(spark, probability):
    sampled_shapes = [
        (2.0, 9.0),
        (10.0, 10.0),
        (30.0, 4.0),
        (300.0, 700.0),
        (2.0, 0.1),
        (0.5, 0.5),
        (3e11, 7e11),
    ]
    expected = {
        shape: np.quantile(
            np.random.default_rng(0).beta(*shape, 2_000_000), probability
        )
        for shape in sampled_shapes
    }
    for shape in (0.001, 0.02, 0.3, 1.0, 5.0, 1e6):
        expected |= {
            (shape, 1.0): probability ** (1 / shape),
            (1.0, shape): 1 - (1 - probability) ** (1 / shape),
        }
    assert compute_quantiles(spark, list(expected), probability) == pytest.approx(
        list(expected.values()), abs=0.003
    )


def test_beta_quantile_handles_degenerate_shapes_and_rejects_invalid_probability(spark):
    assert compute_quantiles(spark, [(0.0, 2.0), (2.0, -1e-17), (None, 1.0)], 0.05) == [
        0.0,
        1.0,
        None,
    ]
    with pytest.raises(ValueError, match="between 0 and 1"):
        compute_quantiles(spark, [(1.0, 1.0)], 1.0)


def test_blocks_unseen_host_of_junk_domain_when_host_rates_are_zero_or_one(spark):
    outcomes = [
        row
        for site in range(12)
        for host in "abc"
        for row in make_labelled_urls(f"{host}.s{site}.org", 0, 20)
    ]
    outcomes += [
        row
        for site in range(6)
        for row in make_labelled_urls(f"hacked.s{site}.org", 20, 0)
    ]
    outcomes += [
        row
        for host in "abcdefghijklmnop"
        for row in make_labelled_urls(f"{host}.junk.org", 20, 0)
    ]
    pages_df = make_pages_df(spark, ["https://new.junk.org/", "https://new.s0.org/"])
    result_df = filter_urls(pages_df, create_small_df(spark, outcomes, OUTCOME_SCHEMA))
    assert_same_rows(
        result_df.select("host", "verdict"),
        [("new.junk.org", "block"), ("new.s0.org", "allow")],
    )


def test_job_matches_sql(spark, corpus_dir, corpus):
    result_df = jobs.judge_urls(spark, corpus_dir)
    assert_same_rows(
        result_df.select(result_df.columns[:4]), corpus.sql(MATCHING_URL_RULES_SQL)
    )
    rows = collect_records(result_df)
    assert all(
        row["verdict"] == jobs.URL_RULES[row["rule"]] for row in rows if row["rule"]
    )
    assert any(row["labelled_pages"] for row in rows)
