"""Test distributed ranks and medians against plain Python reference implementations."""

import random
import statistics

import pytest

from scorefold.operators.order_statistics import (
    SLICE_COLUMN,
    compute_exact_median,
    partition_by_range,
    with_global_row_number,
)
from scorefold.operators.relational import create_small_df
from scorefold.operators.scorecards import build_league_table
from tests.support.rows import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(accuracy)
    samplers = {
        "spread": rng.random,
        "tied": lambda: float(rng.randint(0, 1)),
        "lopsided": lambda: rng.random() ** 50,
    }
    sizes = [*range(1, 40), 999, 1_000, 20_000]
    groups = {
        f"{distribution} {size}": [sampler() for _ in range(size)]
        for distribution, sampler in samplers.items()
        for size in sizes
    }
    df = create_small_df(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "name string, value double",
    )
    medians_df = compute_exact_median(
        df.repartition(5), ["name"], "value", "median", accuracy
    )
    assert dict(medians_df.collect()) == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    values = random.Random(1).sample(range(1_000), 1_000)
    partitioned_df = partition_by_range(
        create_small_df(spark, [(value,) for value in values], "value long"), "value"
    )
    assert partitioned_df.select(SLICE_COLUMN).distinct().count() == 8
    assert_same_rows(
        with_global_row_number(partitioned_df, ["value"]).drop(SLICE_COLUMN),
        [(value, value + 1) for value in values],
    )


def test_league_table_ranks_large_group_with_many_ties_at_cap(spark):
    rng = random.Random(1)
    areas = {f"N{i}": rng.choice(["S1", "S2", None]) for i in range(900)}
    rates = {code: min(rng.randint(-5, 150) / 100, 1.0) for code in areas}
    panel_df = create_small_df(
        spark,
        [(20231031, "A", code, rate, 1.0) for code, rate in rates.items()],
        "ach_date int, ind_cd string, pcn_cd string, num double, den double",
    )

    def compute_expected_ranks(code):
        higher_codes = [other for other in rates if rates[other] > rates[code]]
        lower_count = sum(rate < rates[code] for rate in rates.values())
        return (
            1 + len(higher_codes),
            1 + sum(areas[other] == areas[code] for other in higher_codes),
            lower_count / len(rates),
        )

    league_df = build_league_table(
        panel_df,
        create_small_df(spark, list(areas.items()), "pcn_cd string, subicb_cd string"),
    )
    assert_same_rows(
        league_df,
        [
            (
                20231031,
                "A",
                code,
                areas[code],
                rates[code],
                *compute_expected_ranks(code),
            )
            for code in rates
        ],
    )
