"""Scalar column expressions. All stay JVM-side and inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True for NULL and for IEEE NaN (Spark orders NaN above every number)."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value is unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


# Raw scores are snapped to this grid. Summing the same leaf values in a
# different order can leave two equal scores one unit in the last place
# apart; snapping turns such near-ties back into ties, identically in any
# engine, because it uses only IEEE multiply, add and floor.
RAW_SCALE = 1e10


def snap_raw(c: Column | str) -> Column:
    """``floor(x * 1e10 + 0.5) / 1e10``: the score rounded to 10 decimals."""
    return F.floor(_col(c) * F.lit(RAW_SCALE) + F.lit(0.5)).cast("double") / F.lit(RAW_SCALE)


def sigmoid(c: Column | str) -> Column:
    """1 / (1 + exp(-x)): the score the workflow reports as ``pred_prob``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(c)))


def soft_label_expr(
    gap: Column | str,
    rank: Column | str,
    alpha: float | Column = 3.0,
    gamma: float | Column = 0.3,
    eps: float = 1e-6,
) -> Column:
    """Soft label from the gap to the best eligible margin and the finishing rank.

    ``clip(exp(-alpha * max(gap, 0)) * exp(-gamma * (rank - 2)), eps, 1 - eps)``,
    computed as ``exp(-e)`` with the exponent ``e = alpha * max(gap, 0) +
    gamma * (rank - 2)`` snapped to 10 decimals: margins are decimals, and
    gaps such as 0.5 - 0.4 and 0.2 - 0.1 differ only in the last bit, which
    the exponential would otherwise turn into an arbitrary order of equal
    labels. NULL when the gap is NULL (``greatest``/``least`` skip NULLs, so
    the guard keeps a missing gap from earning the best label).
    """
    gap, rank = _col(gap), _col(rank)
    a = alpha if isinstance(alpha, Column) else F.lit(float(alpha))
    g = gamma if isinstance(gamma, Column) else F.lit(float(gamma))
    exponent = a * F.greatest(gap, F.lit(0.0)) + g * (rank.cast("double") - F.lit(2.0))
    raw = F.exp(-snap_raw(exponent))
    clipped = F.least(F.greatest(raw, F.lit(float(eps))), F.lit(1.0 - float(eps)))
    return F.when(gap.isNotNull() & rank.isNotNull(), clipped)
