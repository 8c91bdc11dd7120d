"""Test that jobs expressible in SQL match their reference queries, including column names and types."""

import pytest

from scorefold.plans import (
    feed_audit,
    performance,
)
from scorefold.streaming import jobs as streams
from tests.support.dataset import expected_payout_changes
from tests.support.rows import assert_same_rows


def test_double_count_payout_impact(spark, dataset):
    single_count_overrides = {
        "accepted_submissions": "SELECT * FROM single_counted_submissions"
    }
    expected = expected_payout_changes(
        dataset.expected("fact_performance"),
        dataset.expected("fact_performance", single_count_overrides),
    )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        feed_audit.double_count_payout_impact(spark, dataset.path), expected
    )
