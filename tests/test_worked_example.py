"""End-to-end tests from submissions to payouts, checked against hand-calculated values."""

import pytest

from scorefold import Scheme, Settings
from scorefold.plans import feed_audit, performance, quality, register, scorecards
from tests.support.example import EXAMPLE_INPUTS, make_submissions
from tests.support.files import (
    make_delivery_row,
    make_feed_row,
    make_register_workbook,
    write_inputs,
)
from tests.support.rows import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the example inputs, with optional table overrides."""

    def run_job(job, scheme=None, **tables):
        input_dir = write_inputs(tmp_path / job.__name__, **EXAMPLE_INPUTS | tables)
        return job(spark, input_dir, Settings(scheme=scheme or Scheme()))

    return run_job


def test_latest_period_has_expected_scores_projections_and_payouts(run):
    fact_df = run(performance.fact_performance)
    expected = {
        "p_ind_ach": [0.59, 0.75, None, None],
        "p_ind_ach_proj": [0.756667, 0.838889, 0.840556, 0.840556],
        "num_proj": [151.333333, 83.888889, None, None],
        "p_pts_ach": [0, 0.666667, None, None],
        "p_pts_ach_proj": [0.711111, 1, 1, 1],
        "nat_avg_list": [20_000] * 4,
        "nat_avg_prev": [0.0075] * 4,
        "list_adj": [1.5, 0.5, 1, 0],
        "prev_adj": [0.888889, 1.333333, 1, 1],
        "payout": [0, 1936, None, None],
        "budget": [5227.2, 2613.6, 3920.4, 0],
        "payout_proj": [4130.133333, 2904, 4356, 0],
        "p_ind_pts_bin": [0, 7, -1, -1],
    }
    october_rows = fact_df.filter("ach_date = 20231031").orderBy("pcn_cd").collect()
    for column, values in expected.items():
        assert [row[column] for row in october_rows] == pytest.approx(
            values, abs=1e-6
        ), column
    assert (
        fact_df.filter("ach_date < 20231031 AND p_ind_ach_proj IS NULL").count()
        == 12
        == fact_df.count() - 4
    )


def test_imputation_uses_only_observed_rates(run):
    feed = [
        *make_submissions("PA", [(2, 10), None, (6, 10), None]),
        *make_submissions("PB", [None, (15, 10), None, (1, None)]),
    ]
    audit_df = run(performance.audit_imputation, submission_feed=feed)
    imputed_df = audit_df.select(
        "pcn_cd", "m0_patched", "m1_patched", "m2_patched", "m3_patched"
    )
    uncapped_national_rates = (None, 0.6, 1.5, 0.2)
    rows_with_history = [("A", 0.4, 0.6, 0.4, 0.2), ("B", 1.0, 1.0, 1.0, 1.0)]
    assert_same_rows(
        imputed_df,
        [
            *rows_with_history,
            ("C", *uncapped_national_rates),
            ("D", *uncapped_national_rates),
        ],
    )


def test_trend_projection_has_a_cap_but_no_floor(run):
    feed = [
        *make_submissions("PA", [(6, 10), (7, 10), (8, 10), (9, 10)]),
        *make_submissions("PB", [(4, 10), (3, 10), (2, 10), (1, 10)]),
        *make_submissions("PC", [(3, 10)] * 4),
    ]
    audit_df = run(performance.audit_projection, submission_feed=feed).filter(
        "pcn_cd < 'D'"
    )
    projected_df = audit_df.select(
        "pcn_cd", "p_ind_ach_proj", "p_ind_ach_proj_uncapped"
    )
    assert_same_rows(
        projected_df, [("A", 1.0, 1.4), ("B", -0.4, -0.4), ("C", 0.3, 0.3)]
    )


def test_projected_numerator_uses_uncapped_rate(run):
    feed = make_submissions("PA", [(60, 100)], [20231031])
    rules = [("X", "C_GROWTH", 7, 1.9)]
    result_df = run(
        performance.group_achievement, submission_feed=feed, projection_rules=rules
    ).filter("pcn_cd = 'A'")
    assert_same_rows(
        result_df.select("p_ind_ach_proj", "num_proj", "den_proj"),
        [(1.0, 114.0, 100.0)],
    )


def test_month_without_a_rule_has_no_projection(run):
    audit_df = run(
        performance.audit_projection,
        submission_feed=make_submissions("PA", [(1, 2)], [20230731]),
    )
    rows_without_history = [(code, None, None, None) for code in "BCD"]
    projected_df = audit_df.select("pcn_cd", "p_ind_ach_w", "rule_cd", "p_ind_ach_proj")
    assert_same_rows(projected_df, [("A", 0.5, None, None), *rows_without_history])


def test_scheme_configures_trend_weights_and_budget_share(run):
    fact_df = run(
        performance.fact_performance, Scheme(trend_weights=[1], budget_share=0.5)
    )
    result_df = fact_df.filter("ach_date = 20231031 AND pcn_cd = 'B'")
    assert_same_rows(
        result_df.select("p_ind_ach_proj", "budget"), [(0.75 + 5 * 0.03, 1452.0)]
    )


def test_hierarchy_is_as_of_latest_period_even_if_it_has_only_drafts(run):
    draft = make_feed_row(ach_date=20231130, last_submission="N")
    networks = [
        {"pcn_cd": "closes that day", "close_date": 20231130},
        {"pcn_cd": "closed before", "close_date": 20231129},
        {"pcn_cd": "opens later", "open_date": 20250101},
    ]
    dates = {
        "starts": (20231130, None),
        "ends": (1, 20231130),
        "ended": (1, 20231129),
        "no start": (None, None),
    }
    memberships = [
        (code, None, "closes that day", start, end)
        for code, (start, end) in dates.items()
    ]
    tables = {
        "submission_feed": [make_feed_row(), draft],
        "care_networks": networks,
        "practice_spells": memberships,
    }
    members_df = run(performance.dim_unit_mapping, **tables).select("pcn_cd", "gp_cd")
    assert_same_rows(
        members_df,
        [
            ("closes that day", "starts"),
            ("closes that day", "ends"),
            ("opens later", None),
        ],
    )


def test_automatic_submission_and_its_correction_are_both_counted(run):
    feed = [
        make_feed_row(
            raw_value="1", submit_user_id="cro-processor", last_submission="N"
        ),
        make_feed_row(
            raw_value="2", submit_user_id="cro-processor", last_submission=None
        ),
        make_feed_row(raw_value="4", submit_user_id=None),
        make_feed_row(raw_value="8", last_submission="N"),
        make_feed_row(raw_value="16", submit_user_id=None, last_submission=None),
    ]
    measures_df = run(performance.unit_measures, submission_feed=feed)
    assert_same_rows(measures_df.select("num", "den", "pca"), [(None, 7.0, None)])


@pytest.mark.parametrize("current_year", [2023, 2024])
def test_retired_code_is_counted_only_within_its_validity_period(run, current_year):
    tables = {
        "submission_feed": [
            make_feed_row(ind_code="NCD112", ach_date=period)
            for period in (20230331, 20230430)
        ],
        "measure_map": [(None, "NCD112", "DEN", None, "den")],
    }
    cleaned_df = run(
        performance.clean_submissions, Scheme(current_year=current_year), **tables
    )
    assert_same_rows(cleaned_df.select("ach_date", "ind_code"), [(20230331, "NCD123")])


def test_duplicate_memberships_fan_out_submitted_rows_but_not_missing_ones(run):
    memberships = [{"gp_cd": "PB", "pcn_cd": "B", "start_rel": 20200401}] * 2_500
    fact_df = run(performance.fact_unit_data, practice_spells=memberships)
    counts_df = fact_df.groupBy("gp_cd", "submit_status").count()
    assert_same_rows(
        counts_df, [("PB", True, 3 * 2_500), ("PB", False, 1), (None, False, 4)]
    )


def test_earnings_fall_back_to_latest_period_with_a_network_submission(run):
    feed = [
        *make_submissions("PB", [(75, 100)], [20230430]),
        *make_submissions("outsider", [(1, 2)] * 4),
    ]
    statement_df = run(
        scorecards.group_earnings_statement, submission_feed=feed
    ).filter("pcn_cd = 'B'")
    assert_same_rows(
        statement_df.select("ach_date", "payout", "payout_proj"),
        [(20230430, 1452.0, None)],
    )


def test_no_status_changes_within_a_single_period(run):
    assert run(
        quality.quality_status_changes,
        submission_feed=make_submissions("PA", [(1, 2)], [20231031]),
    ).isEmpty()


def test_network_without_a_population_is_included(run):
    sizes = {"A": 30_000, "B": 10_000, "C": 20_000, "D": None}
    assert_same_rows(
        run(performance.group_population),
        [(code, size, 20_000.0) for code, size in sizes.items()],
    )


def test_national_rate_is_pooled_over_submitting_networks(run):
    expected = [
        (20230731, 2, 170 / 300),
        (20230831, 1, 104 / 200),
        (20230930, 2, 182 / 300),
        (20231031, 2, 193 / 300),
    ]
    assert_same_rows(run(performance.benchmark_rate).drop("ind_cd"), expected)


def test_national_prevalence_uses_only_population_of_submitting_networks(run):
    expected = [
        (20230731, 0.0075),
        (20230831, 200 / 30_000),
        (20230930, 0.0075),
        (20231031, 0.0075),
    ]
    assert_same_rows(run(performance.benchmark_prevalence).drop("ind_cd"), expected)


def test_integrity_check_flags_duplicate_patient_list_row(run):
    list_rows = [
        *EXAMPLE_INPUTS["patient_lists"],
        {"gp_cd": "PA", "pats": 30_000},
        {"gp_cd": "PB", "sex": "MALE", "pats": 5},
    ]
    expected = [
        ("population_listed_repeatedly", "PA"),
        ("open_network_without_members", "D"),
    ]
    assert_same_rows(run(register.lookup_integrity, patient_lists=list_rows), expected)


def test_maturity_share_is_null_until_horizon_has_elapsed(run):
    submissions = [
        (20230831, "2023-09-02", "30"),
        (20230831, "2023-10-15", "10"),
        (20231031, "2023-11-24", "50"),
    ]
    feed = [
        make_feed_row(ach_date=period, submit_date=day, raw_value=value)
        for period, day, value in submissions
    ]
    maturity_df = run(feed_audit.submission_maturity, submission_feed=feed).filter(
        "within_days >= 14"
    )
    august = [
        (20230831, 14, 0.75, False),
        (20230831, 30, 0.75, False),
        (20230831, 60, 1.0, False),
    ]
    october = [
        (20231031, 14, 0.0, True),
        (20231031, 30, None, True),
        (20231031, 60, None, True),
    ]
    assert_same_rows(
        maturity_df.select("ach_date", "within_days", "den_share", "provisional"),
        august + october,
    )


def test_leave_one_out_rate_loses_no_precision_to_excluded_practice_counts(run):
    counts = {
        "A1": (1, 1e18),
        "A2": (30, 40),
        "B1": (0, 0.1),
        "B2": (1, 1),
        "B3": (1, -1),
        "C1": (1, 2),
    }
    feed = [
        row
        for code, pair in counts.items()
        for row in make_submissions(code, [pair], [20231031])
    ]
    memberships = [
        {"gp_cd": code, "pcn_cd": code[0], "start_rel": 20200401} for code in counts
    ]
    influence_df = run(
        scorecards.unit_influence, submission_feed=feed, practice_spells=memberships
    ).filter("gp_cd LIKE '_1'")
    assert_same_rows(
        influence_df.select("gp_cd", "rate_without"),
        [("A1", 0.75), ("B1", 0.0), ("C1", None)],
    )


def test_payout_impact_of_replacing_automatic_submission_with_correction(run):
    automatic_fields = {"submit_user_id": "cro-processor", "last_submission": "N"}
    feed = [
        row | automatic_fields
        for row in make_submissions("PB", [(50, 100)], [20231031])
    ]
    feed += make_submissions("PB", [(80, 100)], [20231031])
    impact_df = run(feed_audit.double_count_payout_impact, submission_feed=feed).filter(
        "pcn_cd = 'B'"
    )
    assert_same_rows(impact_df, [(20231031, "B", "X", 0.65, 0.8, 0.0, 2178.0, 2178.0)])


def test_payout_is_allocated_in_proportion_to_population(run):
    memberships = [
        *EXAMPLE_INPUTS["practice_spells"],
        {"gp_cd": "PX", "pcn_cd": "B", "start_rel": 20200401},
    ]
    sizes = {"PA": 30_000, "PB": 7_500, "PC": 20_000, "PX": 2_500}
    list_rows = [{"gp_cd": code, "pats": size} for code, size in sizes.items()]
    shares_df = run(
        scorecards.practice_payout_shares,
        practice_spells=memberships,
        patient_lists=list_rows,
    ).filter("pcn_cd = 'B'")
    assert_same_rows(
        shares_df.select("gp_cd", "payout", "payout_proj"),
        [("PB", 1452.0, 2178.0), ("PX", 484.0, 726.0)],
    )


def test_payout_change_is_attributed_to_missing_submission_and_points(run):
    changes_df = run(scorecards.payout_movement).filter("pcn_cd = 'B'")
    components_df = changes_df.select(
        "ach_date", "from_submission", "from_points", "from_prevalence"
    )
    assert_same_rows(
        components_df,
        [
            (20230831, -968.0, 0.0, 0.0),
            (20230930, 1355.2, 0.0, 0.0),
            (20231031, 0.0, 580.8, 0.0),
        ],
    )


def test_detects_changes_in_new_register_snapshot(run):
    snapshot = [
        ("A", None, "S"),
        ("B", "Bee", "T"),
        ("C", None, "S", None, None, 20240101),
        ("E", "New", "S"),
    ]
    workbooks = [
        make_delivery_row(1, make_register_workbook(snapshot, []), "register.xlsx")
    ]
    expected = [
        ("B", "renamed", None, "Bee"),
        ("B", "moved", "S", "T"),
        ("C", "close_date_changed", None, "20240101"),
    ]
    expected += [("D", "dropped", None, None), ("E", "added", None, "New")]
    assert_same_rows(
        run(register.network_register_changes, register_workbooks=workbooks), expected
    )
