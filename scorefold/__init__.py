"""Pay-for-performance reporting on Spark.

Practices (units) submit monthly counts per indicator. The library loads and cleans these counts, aggregates them to
networks (groups), forecasts year-end results, calculates payments and publishes fact and dimension tables.
"""

import sys

from pyspark import cloudpickle

from scorefold.config import Scheme, Settings

__all__ = ["Scheme", "Settings"]

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
