"""Test edge cases of the column functions."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorefold.functions import arithmetic, fiscal, parsing, scoring
from tests.support.rows import evaluate_column_function


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Return a helper that asserts a column function's output for each input, with ANSI mode on and off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def check_cases(function, schema, cases):
        assert (
            dict(
                zip(
                    cases,
                    evaluate_column_function(spark, function, schema, list(cases)),
                )
            )
            == cases
        )

    return check_cases


def test_parses_yn_flags_and_numbers(check):
    valid_cases = {
        "Y": 1,
        "N": 0,
        "12.5": 12.5,
        " 12 ": 12,
        "-1": -1,
        "+2": 2,
        "3E0": 3,
        ".5": 0.5,
        "5.": 5,
        "1e-2": 0.01,
    }
    invalid_inputs = [
        "y",
        " Y",
        "NaN",
        "Infinity",
        "12d",
        "0x1p2",
        "1,204",
        "1e999",
        "-1e999",
        "4\n",
        "\t4",
        "٤",
        ".",
        "",
    ]
    check(
        parsing.yn_to_number,
        "text string",
        valid_cases | dict.fromkeys([*invalid_inputs, None]),
    )


def test_parses_formatted_numbers(check):
    valid_cases = {
        " 12,345 ": 12345,
        "1234567": 1234567,
        "72.5%": 0.725,
        "-1,000.5": -1000.5,
        "1,000%": 10,
    }
    invalid_inputs = [
        "123,5",
        "1234,567",
        ",123",
        "1.",
        ".5",
        "+1",
        "5 %",
        "-",
        "n/a",
        "1e3",
        "5\n",
        "",
        None,
    ]
    check(
        parsing.displayed_number,
        "text string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_null_markers_require_exact_match(check):
    cases = {
        "": None,
        "NULL": None,
        "n/a": None,
        None: None,
        "null": "null",
        " n/a": " n/a",
        "N/A": "N/A",
    }
    check(parsing.missing_to_null, "text string", cases)


def test_invalid_or_malformed_dates_parse_to_null(check):
    invalid_inputs = [
        "2023-02-29",
        "2023-2-1",
        "2023-02-01 ",
        "01/02/2023",
        "2023-02-01T00",
        "0000-01-01",
        None,
    ]
    check(
        parsing.strict_date,
        "text string",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs),
    )


def test_timestamps_are_timezone_naive(check, configure):
    configure({"spark.sql.session.timeZone": "Europe/London"})
    dst_gap_case = {("2023-03-26", "01:30:00"): datetime(2023, 3, 26, 1, 30)}
    invalid_inputs = [
        ("2023-03-26", time) for time in ("24:00:00", "23:59:60", "1:30:00", None)
    ]
    cases = dst_gap_case | dict.fromkeys([*invalid_inputs, ("2023-02-30", "10:00:00")])
    check(parsing.strict_moment, "day string, time string", cases)


@pytest.mark.parametrize(
    ("function", "march", "april"),
    [
        (fiscal.year_month_key, 202303, 202304),
        (fiscal.year_month_label, "2023_03", "2023_04"),
        (fiscal.month_label, "MAR", "APR"),
        (fiscal.fiscal_year, 2022, 2023),
        (fiscal.fiscal_year_label, "22/23", "23/24"),
        (fiscal.fiscal_month, 12, 1),
        (fiscal.months_to_year_end, 0, 11),
    ],
)
def test_calendar_functions_at_fiscal_year_boundary(check, function, march, april):
    check(function, "period int", {20230331: march, 20230430: april, None: None})


def test_fiscal_year_with_custom_start_month_and_century_boundary(check):
    check(
        lambda period: fiscal.fiscal_month(period, 10),
        "period int",
        {20231031: 1, 20240930: 12},
    )
    check(
        fiscal.fiscal_year_label, "period int", {20000131: "99/00", 20080430: "08/09"}
    )


def test_next_day_key(check):
    cases = {
        20221231: 20230101,
        20240228: 20240229,
        20230228: 20230301,
        20230231: None,
        202309: None,
        -1: None,
    }
    check(fiscal.next_day_key, "key int", cases)


def test_cap_preserves_null(check):
    check(arithmetic.cap, "value double", {1.5: 1, 0.5: 0.5, -2.0: -2, None: None})


def test_null_safe_divide_and_positive_ratio(check):
    schema = "dividend double, divisor double"
    check(arithmetic.null_safe_divide, schema, {(1.0, 2.0): 0.5, (1.0, 0.0): None})
    fallback_cases = dict.fromkeys(
        [(0.0, 2.0), (1.0, 0.0), (-1.0, -2.0), (None, 2.0)], 7
    )
    check(
        lambda *cols: arithmetic.positive_ratio(*cols, 7.0),
        schema,
        {(1.0, 2.0): 0.5} | fallback_cases,
    )


def test_row_mean_skips_nulls_and_counts_zeros(check):
    cases = {(1.0, None, 2.0): 1.5, (0.0, None, 3.0): 1.5, (None, None, None): None}
    check(arithmetic.row_mean, "a double, b double, c double", cases)


def test_null_differs_from_zero(check):
    cases = {
        (None, None): False,
        (None, 0.0): True,
        (1.0, 1.05): False,
        (1.0, 1.2): True,
    }
    check(lambda *cols: arithmetic.differs(*cols, 0.1), "a double, b double", cases)


def test_achievement_rate(check):
    cases = {
        (5, 10): 0.5,
        (12, 10): 1,
        (-1, 10): -0.1,
        (5, 0): 0,
        (None, 0): 0,
        (None, 10): None,
        (5, None): None,
    }
    check(scoring.achievement_rate, "num int, den int", cases)


def test_threshold_points(check):
    interpolated_cases = {
        (0.5, 0.5, 0.75): 0,
        (0.625, 0.5, 0.75): 0.5,
        (0.75, 0.5, 0.75): 1,
        (None, 0.5, 0.75): None,
    }
    single_threshold_cases = {
        (0.6, 0.6, 0.6): 1,
        (0.59, 0.6, 0.6): 0,
        (None, 0.6, 0.6): None,
    }
    check(
        scoring.threshold_points,
        "rate double, lower double, upper double",
        interpolated_cases | single_threshold_cases,
    )


def test_points_bands(check):
    cases = {
        None: -1,
        0.0: 0,
        0.05: 1,
        0.1: 2,
        0.3: 4,
        0.8999999999999999: 9,
        0.9: 10,
        1.0: 10,
    }
    check(scoring.points_band, "share double", cases)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(-2, 2), min_size=1, max_size=50),
    st.floats(0, 1),
    st.floats(0, 1),
)
def test_threshold_points_are_monotonic_in_rate(spark, rates, lower, upper):
    rows = [(rate, lower, upper) for rate in sorted(rates)]
    shares = evaluate_column_function(
        spark, scoring.threshold_points, "rate double, lower double, upper double", rows
    )
    assert [0, *shares, 1] == sorted([0, *shares, 1])
