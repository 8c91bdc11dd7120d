"""Test historical report snapshots and closed years against the performance fact table recomputed for each."""

from dataclasses import replace

import pytest

from scorefold import Scheme
from scorefold.plans import history, loading
from scorefold.plans.report import Report
from scorefold.sources.warehouse import FeedTable
from tests.support.example import EXAMPLE_INPUTS, make_submissions
from tests.support.files import make_delivery_row, make_extract_zip, write_inputs
from tests.support.rows import assert_same_rows, to_sorted_rows


def build_feed_query_until(period):
    predicate = f"code_listed AND period_listed AND ach_date <= {period}"
    return f"SELECT * EXCLUDE (submit_day, submitted_at, code_listed, period_listed) FROM converted_feed WHERE {predicate}"


def build_scheme_terms_query(year):
    return f"""SELECT pcg_cd AS ind_cd, ind_lt AS lt, ind_ut AS ut, pts, pt_val FROM (SELECT pcg_cd FROM scheme_info)
               LEFT JOIN (SELECT * FROM scheme_years WHERE fy = '{year}') USING (pcg_cd)"""


def test_backfill_matches_point_in_time_fact_table(spark, dataset):
    expected = []
    for (period,) in dataset.sql("SELECT ach_date FROM period_calendar").fetchall():
        snapshot = dataset.expected(
            "fact_performance", {"load_feed": build_feed_query_until(period)}
        )
        expected += snapshot.filter(f"ach_date = {period}").fetchall()
    result_df = history.backfill_report_history(spark, dataset.path)
    assert_same_rows(result_df, expected)
    assert_same_rows(
        result_df.filter(f"ach_date = {period}"),
        snapshot.filter(f"ach_date = {period}"),
    )


def test_rollover_uses_membership_and_terms_of_each_year(spark, sample):
    closed_year_overrides = {
        "load_feed": build_feed_query_until(20230331),
        "dim_scheme_info": build_scheme_terms_query("22/23"),
    }
    expected_closed = sample.expected("fact_performance", closed_year_overrides)
    open_year_overrides = {
        "load_feed": "SELECT * FROM refreshed_feed",
        "dim_scheme_info": build_scheme_terms_query("23/24"),
    }
    expected_open = sample.expected("fact_performance", open_year_overrides).filter(
        "ach_date > 20230331"
    )
    result_df = history.year_end_rollover(spark, sample.path)
    for status, expected in {"closed": expected_closed, "open": expected_open}.items():
        assert len(expected) > 0
        assert_same_rows(
            result_df.filter(result_df.year_status == status).drop("year_status"),
            expected,
        )


def test_closed_years_are_unaffected_by_new_data_new_terms_and_failed_runs(
    spark, tmp_path, settings, monkeypatch
):
    def write_input_dir(name, points, measures_by_period):
        tables = {
            "submission_feed": make_submissions("PB", [(80, 100)], [20230331]),
            "feed_archives": [
                make_delivery_row(
                    1,
                    make_extract_zip(
                        make_submissions(
                            "PB", measures_by_period.values(), measures_by_period
                        )
                    ),
                )
            ],
            "scheme_years": [
                (year, "X", 0.0, 1.0, points, 2.0) for year in ("22/23", "23/24")
            ],
        }
        return write_inputs(tmp_path / name, **EXAMPLE_INPUTS | tables)

    def run_rollover(input_dir, **options):
        rollover_df = history.year_end_rollover(spark, input_dir, settings, **options)
        return rollover_df.filter("pcn_cd = 'B'").select(
            "ach_date", "payout", "year_status"
        )

    def raise_connection_error(*_):
        raise OSError("connection lost")

    first_dir = write_input_dir("first", 10, {20240331: (50, 100)})
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FeedTable, "close_year", raise_connection_error)
        run_rollover(first_dir)
    assert_same_rows(
        run_rollover(first_dir), [(20230331, 8.0, "closed"), (20240331, 5.0, "open")]
    )

    second_dir = write_input_dir(
        "second", 100, {20230331: (1, 100), 20240331: (1, 100), 20240430: (30, 100)}
    )
    expected = [
        (20230331, 8.0, "closed"),
        (20240331, 50.0, "closed"),
        (20240430, None, "open"),
    ]
    assert_same_rows(run_rollover(second_dir, year_end=20240331), expected)

    refreshed_df = loading.refresh_current_year(spark, second_dir, settings).filter(
        "field_name = 'num'"
    )
    assert to_sorted_rows(refreshed_df.select("ach_date", "amount")) == [
        (20230331, 80.0),
        (20240331, 50.0),
        (20240430, 30.0),
    ]
    assert Report.on_inputs(spark, second_dir, settings).scheme == replace(
        Scheme(), current_year=2024
    )


@pytest.mark.parametrize("year_end", [20230430, 20220331])
def test_closing_rejects_invalid_year_end(year_end):
    with pytest.raises(ValueError, match="does not end a fiscal year"):
        Scheme().after_closing([year_end])
