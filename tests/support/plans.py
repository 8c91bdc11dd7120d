"""Looking at physical plans."""

import re

_UNSCALABLE_PLAN_PATTERNS = {
    "cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python for every row": r"BatchEvalPython",
    "window over a whole table": r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
}


def get_plan_text(df):
    """The text of ``explain``. After an action on the same DataFrame, it is the plan that adaptive execution chose."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_plan_scales(df):
    plan = get_plan_text(df)
    assert not [
        fault
        for fault, pattern in _UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, plan)
    ], plan


def collect_with_plan_check(df):
    """A result as an Arrow table, provided that its plan would also work on large data."""
    assert_plan_scales(df)
    return df.toArrow()
