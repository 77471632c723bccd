"""Arithmetic column expressions with IEEE division semantics.

Spark's ANSI mode raises on division by zero and ``try_divide`` returns NULL for
both ``x/0`` and ``0/0``.  The features of this library follow IEEE rules
instead: ``x/0`` is +inf or -inf by the sign of ``x`` and ``0/0`` is undefined,
which we represent as NULL.  Every expression stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(x: ColumnOrName | float | int) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def div(a: ColumnOrName | float, b: ColumnOrName | float) -> Column:
    """IEEE division: ``a/0`` is +inf or -inf by the sign of ``a``; ``0/0`` is NULL.

    A NULL operand gives NULL.  Non-zero divisors divide as doubles.
    """
    a, b = _c(a).cast("double"), _c(b).cast("double")
    return (
        F.when(b.isNull(), F.lit(None).cast("double"))
        .when(b != 0, a / b)
        .when(a > 0, F.lit(float("inf")))
        .when(a < 0, F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )


def quantized(x: ColumnOrName, step: float) -> Column:
    """``x / step`` rounded to the nearest integer, ties to even, kept as a double."""
    if not step > 0:
        raise ValueError(f"quantization step must be positive, got {step}")
    return F.rint(_c(x).cast("double") / F.lit(float(step)))


def cycle_position(day: ColumnOrName, period: int = 7) -> Column:
    """Position of ``day`` in a cycle of ``period`` days: the non-negative remainder."""
    if period <= 0:
        raise ValueError("period must be positive")
    return F.pmod(_c(day), F.lit(period)).cast("int")


def any_positive(*labels: ColumnOrName) -> Column:
    """1 when the sum of the labels (NULL as 0) is positive, else 0."""
    total = sum((F.coalesce(_c(c), F.lit(0)) for c in labels), F.lit(0))
    return F.when(total > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def calibrate(score: ColumnOrName, w: float | Column) -> Column:
    """Multiply the odds of a probability by ``w``: ``y / (y + (1 - y) / w)``.

    ``y = 0`` stays 0 and ``y = 1`` stays 1; the order of scores is kept.
    ``w`` is a positive number or a column of them.
    """
    if not isinstance(w, Column):
        if not w > 0:
            raise ValueError(f"calibration weight must be positive, got {w}")
        w = F.lit(float(w))
    y = _c(score).cast("double")
    return F.when(y == 0, F.lit(0.0)).otherwise(y / (y + (F.lit(1.0) - y) / w))


def clip_probability(q: ColumnOrName, eps: float = 1e-15) -> Column:
    """Clip a probability to ``[eps, 1 - eps]`` so that its logarithms are finite."""
    return F.least(F.greatest(_c(q).cast("double"), F.lit(eps)), F.lit(1.0 - eps))
