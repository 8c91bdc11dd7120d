"""Test sketches, clustering and models against exact counts, brute-force results or holdout data."""

import bisect
from collections import Counter, defaultdict

import numpy as np
import pytest

from scorefold.operators import peers
from scorefold.operators.relational import create_small_df
from scorefold.plans import feed_audit, learning
from tests.support.files import write_inputs
from tests.support.rows import assert_same_rows, to_sorted_rows


def test_approx_distinct_submitters_within_five_percent(spark, dataset):
    exact_counts = dataset.sql(
        "SELECT span, count(*), count(DISTINCT org_code), count(DISTINCT submit_user_id) "
        "FROM (SELECT *, unnest([ach_date::VARCHAR, if(ach_date > 20230331, '23/24', '22/23'), 'all']) AS span "
        "FROM load_feed) GROUP BY span"
    )
    approx_counts = to_sorted_rows(
        feed_audit.approx_distinct_submitters(spark, dataset.path)
    )
    for approx_row, exact_row in zip(
        approx_counts, to_sorted_rows(exact_counts), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_finds_all_heavy_hitters_and_excludes_infrequent_submitters(spark, dataset):
    rows = dataset.sql(
        "SELECT ach_date, org_code, submit_user_id FROM load_feed"
    ).fetchall()
    period_totals = Counter(period for period, _, _ in rows)
    exact_counts = Counter(
        (row[0], *submitter)
        for row in rows
        for submitter in zip(("practice", "user"), row[1:])
        if submitter[1]
    )
    heavy_hitters = {
        row[:3]: row[3:]
        for row in to_sorted_rows(feed_audit.heavy_submitters(spark, dataset.path))
    }

    def get_frequent_submitters(min_share):
        return {
            submitter
            for submitter, count in exact_counts.items()
            if count >= min_share * period_totals[submitter[0]]
        }

    assert (
        set()
        < get_frequent_submitters(0.02)
        <= set(heavy_hitters)
        <= get_frequent_submitters(0.01)
    )
    for submitter, (period_rows, estimate) in heavy_hitters.items():
        assert period_rows == period_totals[submitter[0]]
        assert abs(estimate - exact_counts[submitter]) <= 0.01 * period_rows


def test_imputed_rates_match_dense_ridge_regression(spark, dataset):
    expected = []
    for indicator, rates_pdf in dataset.expected("group_rates").df().groupby("ind_cd"):
        factors = [rates_pdf[name].to_numpy() for name in ("pcn_cd", "ach_date")]
        design = np.hstack(
            [factor[:, None] == np.unique(factor) for factor in factors]
        ).astype(float)
        is_observed = rates_pdf.p_ind_ach.notna().to_numpy()
        mean = rates_pdf.p_ind_ach.mean()
        gram = design[is_observed].T @ design[is_observed] + np.eye(design.shape[1])
        effects = np.linalg.solve(
            gram, design[is_observed].T @ (rates_pdf.p_ind_ach[is_observed] - mean)
        )
        observed_counts = Counter(rates_pdf.pcn_cd[is_observed])
        for row, estimate in zip(
            rates_pdf[~is_observed].itertuples(),
            (mean + design[~is_observed] @ effects).clip(0, 1),
        ):
            expected.append(
                (
                    row.ach_date,
                    row.pcn_cd,
                    indicator,
                    observed_counts[row.pcn_cd],
                    mean,
                    estimate,
                )
            )
    assert_same_rows(learning.learn_missing_rates(spark, dataset.path), expected)


def _compute_auc(predictions_pdf, score_col):
    pairwise_diffs = (
        predictions_pdf[score_col][predictions_pdf.missed].to_numpy()[:, None]
        - predictions_pdf[score_col][~predictions_pdf.missed].to_numpy()
    )
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def test_missed_submission_holdout_auc_is_on_par_with_historical_baseline(
    spark, sample
):
    predictions_df = learning.predict_missed_submission(spark, sample.path)
    expected_history = sample.sql(
        "SELECT gp_cd, ind_cd, bool_or(NOT submit_status) FILTER (m_past = 0) AS missed, "
        "avg((NOT submit_status)::INTEGER) FILTER (m_past < 0) AS past_miss_share "
        "FROM (SELECT DISTINCT * FROM fact_unit_data) JOIN period_calendar USING (ach_date) "
        "WHERE gp_cd IS NOT NULL GROUP BY ALL"
    )
    assert_same_rows(predictions_df.drop("miss_probability"), expected_history)
    predictions_pdf = predictions_df.toPandas()
    assert predictions_pdf.miss_probability.between(0, 1).all()
    model_auc = _compute_auc(predictions_pdf, "miss_probability")
    assert model_auc >= _compute_auc(predictions_pdf, "past_miss_share") - 0.03


def test_missed_submission_model_has_no_leakage_from_latest_period(
    spark, awkward, tmp_path
):
    tables = {name: awkward.rows(name) for name in awkward.tables}
    filtered_feed = [
        row
        for row in tables["submission_feed"]
        if row["ach_date"] != 20231031 or row["org_code"] == "P00"
    ]
    input_dirs = awkward.path, write_inputs(
        tmp_path, **tables | {"submission_feed": filtered_feed}
    )
    full_df, filtered_df = (
        learning.predict_missed_submission(spark, input_dir) for input_dir in input_dirs
    )
    assert full_df.where("missed").count() < filtered_df.where("missed").count()
    assert to_sorted_rows(full_df.drop("missed")) == to_sorted_rows(
        filtered_df.drop("missed")
    )


def assert_valid_clusters(assignments, profiles):
    clusters = defaultdict(list)
    for network, cluster_id, _ in sorted(assignments):
        clusters[cluster_id].append(network)
    assert sorted(row[0] for row in assignments) == sorted(profiles)
    assert list(clusters) == [1, 2, 3, 4][: len(set(map(tuple, profiles.values())))]

    def to_feature_matrix(networks):
        return np.array([profiles[network] for network in networks])

    centroids = np.array(
        [to_feature_matrix(networks).mean(axis=0) for networks in clusters.values()]
    )
    distances = {
        network: np.linalg.norm(centroids - profiles[network], axis=1)
        for network in profiles
    }
    assert [row[2] for row in assignments] == pytest.approx(
        [distances[row[0]][row[1] - 1] for row in assignments], abs=1e-9
    )
    assert (
        np.mean(
            [
                distance <= distances[network].min() + 1e-9
                for network, _, distance in assignments
            ]
        )
        >= 0.98
    )

    quartiles = np.array_split(
        to_feature_matrix(
            sorted(profiles, key=lambda network: (np.mean(profiles[network]), network))
        ),
        4,
    )
    baseline_inertia = sum(
        quartile.var(axis=0).sum() * len(quartile)
        for quartile in quartiles
        if len(quartile)
    )
    assert sum(row[2] ** 2 for row in assignments) <= baseline_inertia + 1e-9


def test_peer_groups_are_valid_and_independent_of_partitioning(spark, sample, request):
    profiles = sample.sql(
        "SELECT pcn_cd, list(p_ind_ach ORDER BY ind_cd) FROM group_rates WHERE ach_date = 20230331 "
        "GROUP BY ALL HAVING count(p_ind_ach) = count(*)"
    )
    assignments = to_sorted_rows(learning.cluster_peer_groups(spark, sample.path))
    assert_valid_clusters(assignments, dict(profiles.fetchall()))
    request.getfixturevalue("many_partitions")
    assert_same_rows(learning.cluster_peer_groups(spark, sample.path), assignments)


@pytest.mark.parametrize(
    "points",
    [
        [(0.1, 0.7)],
        [(0.1, 0.7)] * 9 + [(0.7, 0.1)] * 2,
        [(1.0, 1.0)] * 30 + [(0.0, 0.1), (0.1, 0.0), (0.2, 0.2)],
        [(step / 20, 1 - step / 20) for step in (0, 20, 1, 19, 7, 13, 8, 12)] * 3,
    ],
    ids=["one network", "two profiles", "one crowded profile", "equal means"],
)
def test_peer_groups_handle_degenerate_profiles(spark, points):
    profiles = {f"N{i:02d}": point for i, point in enumerate(points)}
    rows = [
        (network, code, rate, 1.0)
        for network, point in profiles.items()
        for code, rate in zip("AB", point)
    ]
    panel_df = create_small_df(
        spark,
        [*rows, ("gap", "A", 1.0, 1.0)],
        "pcn_cd string, ind_cd string, num double, den double",
    )
    assert_valid_clusters(
        to_sorted_rows(peers.peer_groups(panel_df, ["A", "B"])), profiles
    )
