"""Column expressions that convert counts to achievement rates and rates to points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorefold.functions.arithmetic import cap, null_safe_divide

NO_RATE_BAND = -1
TOP_BAND = 10


def submit_status(den: Column) -> Column:
    """Check whether a denominator was submitted. Zero counts as a submission."""
    return den.isNotNull()


def achievement_rate(num: Column, den: Column) -> Column:
    """Return ``num / den`` capped at 1. A zero denominator gives 0; otherwise a missing count gives null."""
    return F.when(den == 0, 0.0).otherwise(cap(null_safe_divide(num, den)))


def threshold_points(rate: Column, lower: Column, upper: Column) -> Column:
    """Return the share of points earned: 1 at or above ``upper``, 0 at or below ``lower``, and linear in between."""
    return (
        F.when(rate >= upper, 1.0)
        .when(rate <= lower, 0.0)
        .otherwise(null_safe_divide(rate - lower, upper - lower))
    )


def points_band(share: Column) -> Column:
    """Bucket a points share into bands: -1 for null, 0 for no points, and otherwise 1 to 10 in steps of 0.1.

    The share is compared with each boundary because multiplying by ten would round 0.8999999999999999 into band 10.
    """
    band = F.when(share.isNull(), NO_RATE_BAND).when(share == 0, 0)
    for band_number in range(1, TOP_BAND):
        band = band.when(share < band_number / 10, band_number)
    return band.otherwise(TOP_BAND)
