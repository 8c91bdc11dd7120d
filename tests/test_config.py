"""Tests for scheme configuration."""

import pytest

from scorefold import Scheme


def test_default_periods_are_month_ends_for_two_years():
    periods = Scheme().periods
    assert (len(periods), periods[0], periods[-1], Scheme().cutoff) == (
        24,
        20220430,
        20240331,
        20230331,
    )
    assert [period for period in periods if period // 100 % 100 == 2] == [
        20230228,
        20240228,
    ]


def test_leap_day_can_be_a_period():
    scheme = Scheme(leap_day_periods=True)
    assert (scheme.open_year_periods[-2], scheme.year_before(20240229)) == (
        20240229,
        20230228,
    )


def test_from_json_uses_defaults_for_omitted_fields():
    scheme = Scheme.from_json(
        '{"current_year": 2024, "fiscal_start_month": 1, "trend_weights": [1]}'
    )
    assert (len(scheme.periods), scheme.cutoff, scheme.lag_count) == (36, 20231231, 2)
    assert scheme.loaded_codes == Scheme().loaded_codes


@pytest.mark.parametrize(
    "rules",
    [
        {"first_year": 2030},
        {"fiscal_start_month": 13},
        {"trend_weights": ()},
        {"quality_periods": 0},
    ],
)
def test_invalid_rules_raise_value_error(rules):
    with pytest.raises(ValueError, match=next(iter(rules))):
        Scheme(**rules)
