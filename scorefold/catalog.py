"""Job registry, keyed by job name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from scorefold.plans import (
    adhoc,
    feed_audit,
    history,
    learning,
    loading,
    performance,
    planning,
    publishing,
    quality,
    register,
    restatement,
    scorecards,
)
from scorefold.streaming import jobs as streams

_JOB_MODULES = (
    publishing,
    loading,
    performance,
    quality,
    feed_audit,
    restatement,
    history,
    register,
    scorecards,
    planning,
    learning,
    adhoc,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark``, ``input_dir`` and ``settings``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:3]
        == ["spark", "input_dir", "settings"]
    }
