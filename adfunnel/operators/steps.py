"""Find the unit that a measure counts in, though a few values stand off its grid.

If most values are multiples of a unit, so are most gaps between neighbouring
values, and gaps are small numbers of units.  Fractions of the gaps of a bounded
sample therefore give the possible units; each is sharpened on ever larger values.
Whether a unit fits is then counted over all rows, for all columns at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows whose values suggest units, and units a column that are counted over all rows.
SAMPLE_ROWS = 20_000
UNITS_COUNTED = 4
# Gaps whose fractions are tried.
GAPS = 40


def _sharpened(unit: float, error: float, size: np.ndarray, weight: np.ndarray, tolerance: float) -> float:
    """The unit that fits best, when ``unit`` is known up to ``error``.

    Small multiples are used first: they make the unit exact enough to tell which
    of the larger values are multiples.
    """
    limit = 10 * unit
    while True:
        some = size <= limit
        times = np.rint(size[some] / unit)
        near = (times > 0) & (np.abs(size[some] - times * unit) <= tolerance + times * error)
        if near.any():
            w, t = weight[some][near], times[near]
            unit = float((w * t * size[some][near]).sum() / (w * t * t).sum())
            error = min(error, 2 * tolerance / t.max())
        if some.all():
            return unit
        limit *= 10


def likely_units(values: np.ndarray, smallest: float, tolerance: float, share: float) -> list[float]:
    """Units that fit about ``share`` of a sample, the largest first."""
    size = np.sort(np.abs(values))
    nonzero = size[size > tolerance]
    if len(nonzero) <= (1 - share) * len(size):
        return []
    starts = np.flatnonzero(np.diff(nonzero, prepend=-np.inf) > 2 * tolerance)
    distinct, weight = nonzero[starts], np.diff(starts, append=len(nonzero))
    # rare values may stand off the grid: without them gaps are cleaner, if enough values remain
    common = weight > 1
    if (~common * weight).sum() <= (1 - share) * len(size) and common.any():
        clean, kept = distinct[common], weight[common]
    else:
        clean, kept = distinct, weight
    gaps = np.diff(clean, prepend=0.0)
    gap_weight = np.minimum(kept, np.concatenate([[kept.max()], kept[:-1]])).astype(float)
    wide = gaps >= smallest - 2 * tolerance
    if gap_weight[wide].sum() < 0.5 * gap_weight.sum():
        return []
    gaps, gap_weight = gaps[wide], gap_weight[wide]
    order = np.argsort(-gap_weight, kind="stable")[: 3 * GAPS]
    found: list[float] = []
    for gap in np.unique(np.round(np.sort(gaps[order])[:GAPS], 5)):
        top = int((gap + 2 * tolerance) / smallest)
        for at in range(1, top + 1, 10_000):
            parts = np.arange(at, min(at + 10_000, top + 1))
            unit = gap / parts
            off = np.abs(gaps[order] - np.rint(gaps[order] / unit[:, None]) * unit[:, None])
            close = off <= 2 * tolerance + np.rint(gaps[order] / unit[:, None]) * (2e-5 / parts)[:, None]
            fits = (close * gap_weight[order]).sum(axis=1) >= 0.6 * gap_weight[order].sum()
            for k in parts[fits][:UNITS_COUNTED]:
                unit = _sharpened(gap / k, 2e-5 / k, distinct, weight, tolerance)
                if unit >= smallest * (1 - 1e-6) and (np.abs(size - np.rint(size / unit) * unit) <= tolerance).mean() >= share - 0.005:
                    found.append(unit)
            if fits.any():
                break
    found.sort(reverse=True)
    return [u for i, u in enumerate(found) if i == 0 or u < found[i - 1] * (1 - 1e-5)][:UNITS_COUNTED]


def find_steps(df: DataFrame, columns: Sequence[str], smallest: float = 0.01, tolerance: float = 1e-6, share: float = 0.99) -> DataFrame:
    """(measure, value_count, step): for each column the largest unit of which ``share`` of its finite values are multiples.

    A value may miss its multiple by ``tolerance``.  ``step`` is NULL for a column
    without such a unit of at least ``smallest``, without values, or with ``share`` of zeros.
    """
    finite = df.select(*[F.when(~F.isnan(c) & (F.abs(c) != float("inf")), F.col(c).cast("double")).alias(c) for c in columns])
    rows = finite.count()
    luck = F.pmod(F.xxhash64(*columns), F.lit(1_000_003))
    sample = finite.where(luck <= int(1_000_003 * min(1.0, SAMPLE_ROWS / max(rows, 1)))).toPandas()
    units = {c: likely_units(sample[c].dropna().to_numpy(), smallest, tolerance, share) for c in columns}

    def misses(column: str, unit: float) -> F.Column:
        return F.abs(F.col(column) - F.rint(F.col(column) / unit) * unit)

    counts = finite.agg(
        *[F.count(c).alias(c) for c in columns],
        *[F.count_if(F.abs(c) <= tolerance).alias(f"{c}_zero") for c in columns],
        *[F.count_if(misses(c, u) <= tolerance).alias(f"{c}_{i}") for c in columns for i, u in enumerate(units[c])],
    ).first()

    def step(c: str) -> float | None:
        needed = share * counts[c]
        if not counts[c] or counts[f"{c}_zero"] >= needed:
            return None
        return next((u for i, u in enumerate(units[c]) if counts[f"{c}_{i}"] >= needed), None)

    return df.sparkSession.createDataFrame([(c, counts[c], step(c)) for c in columns], "measure string, value_count long, step double")
