"""Helpers for building test inputs and computing expected results without Spark."""

import pytest

pytest.register_assert_rewrite("tests.support.plans", "tests.support.rows")
