"""Row-wise operators: narrow transformations that never shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.config import PRESET, Preset
from adfunnel.functions import any_positive, cycle_position, quantized

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def fill_missing(df: DataFrame, cols: Iterable[str] | None = None, value: int = 0) -> DataFrame:
    """Replace NULL (and NaN in floating columns) with ``value`` in the numeric ``cols``.

    With ``cols=None`` every numeric column is filled.  Types are unchanged, so
    a double column is filled with ``0.0``.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
    targets = numeric if cols is None else list(cols)
    missing = [c for c in targets if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns to fill: {missing}")
    return df.fillna(value, subset=targets) if targets else df


def quantize(df: DataFrame, steps: Mapping[str, float]) -> DataFrame:
    """Replace each column in ``steps`` by ``x / step`` rounded half to even (one projection)."""
    missing = [c for c in steps if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns to quantize: {missing}")
    return df.withColumns({c: quantized(c, s) for c, s in steps.items()})


def add_day_cycle(df: DataFrame, day_col: str = "f_1", out: str = "date_mod", period: int = 7) -> DataFrame:
    """Append the day's position in a ``period``-day cycle."""
    return df.withColumn(out, cycle_position(day_col, period))


def split_label(day: Column | str, validation: int = 66, scoring: int = 67) -> Column:
    """'scoring' for the scoring day, 'validation' for the validation day, else 'train'."""
    d = F.col(day) if isinstance(day, str) else day
    return F.when(d == scoring, "scoring").when(d == validation, "validation").otherwise("train")


def split_by_day(
    df: DataFrame, day_col: str = "f_1", validation: int = 66, scoring: int = 67, out: str = "split"
) -> DataFrame:
    """Append a ``split`` column: every day other than the validation and scoring days trains."""
    return df.withColumn(out, split_label(F.coalesce(F.col(day_col), F.lit(0)), validation, scoring))


def engaged(df: DataFrame, labels: Iterable[str] = ("is_clicked", "is_installed"), out: str = "engaged") -> DataFrame:
    """Append ``engaged`` = 1 when any label is positive (NULL counts as 0)."""
    return df.withColumn(out, any_positive(*labels))


def filter_engaged(df: DataFrame, labels: Iterable[str] = ("is_clicked", "is_installed")) -> DataFrame:
    """Keep rows where any label equals 1 (NULL counts as 0).

    Written as plain equalities (NULL never equals 1), so the filter is pushed
    into the Parquet scan.
    """
    cond = None
    for c in labels:
        term = F.col(c) == 1
        cond = term if cond is None else (cond | term)
    return df.filter(cond)


def stack(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping repeats; absent columns become NULL."""
    if not frames:
        raise ValueError("nothing to stack")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop ``cols``; naming a column that does not exist is an error."""
    cols = list(cols)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop unknown columns: {missing}")
    return df.drop(*cols)


def feature_columns(df: DataFrame, label: str, exclude: Iterable[str]) -> list[str]:
    """Model inputs: every column but ``label`` and the excluded ones (which must exist)."""
    exclude = list(exclude)
    missing = [c for c in exclude if c not in df.columns]
    if missing:
        raise ValueError(f"cannot exclude unknown columns: {missing}")
    return [c for c in df.columns if c != label and c not in exclude]


def with_lists(df: DataFrame, preset: Preset = PRESET, keep: Iterable[str] = ()) -> DataFrame:
    """Compact view of an impressions frame: id, day, ``codes`` and ``numbers`` arrays, then ``keep``.

    ``codes`` holds the category columns and ``numbers`` the flag and measure
    columns, each in column order; a NULL value is a NULL element.
    """
    return df.select(
        preset.id_col,
        preset.day_col,
        F.array(*[F.col(c) for c in preset.category_cols]).alias("codes"),
        F.array(*[F.col(c) for c in (*preset.flag_cols, *preset.measure_cols)]).alias("numbers"),
        *keep,
    )
