"""Quantiles of beta distributions, by numerical integration in built-in functions.

Closed-form bounds assume a bell shape. Where hosts are either sound or junk, a posterior from few labels instead piles
up at 0 or 1, and they miss by tenths. Over the logit of the rate every beta density has a single peak, so it is summed
there, in cells that are narrow at the peak and widen exponentially into both tails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorefold.llm.frames import (
    with_columns_evaluated_once,
    stash_input_columns,
    restore_input_columns,
)

_NUM_GRID_CELLS = 128
_MIN_SHAPE = 1e-9


def _log_density(logit: Column) -> Column:
    """The log density of the logit, up to a constant, in a form that cannot overflow."""
    alpha = F.col("alpha")
    beta = F.col("beta")
    distance = F.abs(logit)
    return -F.when(logit < 0, alpha).otherwise(beta) * distance - (
        alpha + beta
    ) * F.log1p(F.exp(-distance))


def _cells_to_quantile(masses: Column, share: float) -> Column:
    """How many leading cells, the last one in part, hold a share of all the mass."""

    def take(state: Column, mass: Column) -> Column:
        wanted = state["wanted"]
        part = (
            F.when(wanted <= 0, 0.0).when(wanted >= mass, 1.0).otherwise(wanted / mass)
        )
        return F.struct(
            (wanted - mass).alias("wanted"), (state["cells"] + part).alias("cells")
        )

    total = F.aggregate(masses, F.lit(0.0), lambda so_far, mass: so_far + mass)
    return F.aggregate(
        masses,
        F.struct((share * total).alias("wanted"), F.lit(0.0).alias("cells")),
        take,
    )["cells"]


def with_beta_quantile(rows: DataFrame, probability: float) -> DataFrame:
    """Add the ``quantile`` of the distribution that each row's ``alpha`` and ``beta`` give, to a few thousandths.

    A shape that rounding has left at 0 or below counts as just above 0, and a null shape gives null.
    """
    if not 0 < probability < 1:
        raise ValueError("a probability or confidence must lie between 0 and 1")
    shapes = {
        name: F.when(F.col(name) < _MIN_SHAPE, _MIN_SHAPE).otherwise(F.col(name))
        for name in ("alpha", "beta")
    }
    alpha, beta, mode, scale, first, step = map(
        F.col, ("alpha", "beta", "mode", "scale", "first", "step")
    )
    deviation = F.sqrt(1 / alpha + 1 / beta)
    rows = with_columns_evaluated_once(
        stash_input_columns(rows, **shapes),
        mode=F.log(alpha / beta),
        scale=F.least(deviation, F.lit(1.0)),
    )
    # Far out, each tail decays at the rate of its shape. These ends leave out about a millionth of the mass.
    below, above = (
        F.asinh((6 * deviation + 14 / shape) / scale) for shape in (alpha, beta)
    )
    rows = with_columns_evaluated_once(
        rows,
        first=-below,
        step=(below + above) / _NUM_GRID_CELLS,
        peak=_log_density(mode),
    )

    def offset_at(cells: Column) -> Column:
        return scale * F.sinh(first + cells * step)

    def mass_at(offset: Column) -> Column:
        return F.exp(_log_density(mode + offset) - F.col("peak")) * F.sqrt(
            offset * offset + scale * scale
        )

    centres = F.transform(
        F.sequence(F.lit(0), F.lit(_NUM_GRID_CELLS - 1)),
        lambda cell: offset_at(cell + 0.5),
    )
    rows = with_columns_evaluated_once(rows, masses=F.transform(centres, mass_at))
    logit = mode + offset_at(_cells_to_quantile(F.col("masses"), probability))
    return restore_input_columns(rows, quantile=1 / (1 + F.exp(-logit)))
