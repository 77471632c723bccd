"""Row-level jobs: filling, quantizing, cycles, keys, splits, labels and stacking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.config import PRESET
from adfunnel.jobs.common import dataset, filled_labelled, stacked, stacked_filled
from adfunnel.operators.crosses import add_cross_keys
from adfunnel.operators.rows import (
    add_day_cycle,
    engaged,
    feature_columns,
    filter_engaged,
    quantize as quantize_columns,
    split_by_day,
    with_lists,
)

P = PRESET


def zero_fill(spark: SparkSession, base: str) -> DataFrame:
    """Labelled impressions with every missing feature and label as 0, as id/day/codes/numbers/labels."""
    return with_lists(filled_labelled(spark, base), P, keep=P.labels)


def quantize(spark: SparkSession, base: str) -> DataFrame:
    """The 27 preset measures of all impressions divided by their steps and rounded half to even."""
    df = quantize_columns(stacked_filled(spark, base), P.steps)
    return df.select(P.id_col, *P.steps)


def day_cycle(spark: SparkSession, base: str) -> DataFrame:
    """Every impression's position in the seven-day cycle."""
    df = stacked_filled(spark, base).select(P.id_col, P.day_col)
    return add_day_cycle(df, P.day_col, P.cycle_col, P.cycle_period)


def _cross_input(df: DataFrame) -> DataFrame:
    return add_day_cycle(df, P.day_col, P.cycle_col, P.cycle_period)


def cross_key(spark: SparkSession, base: str) -> DataFrame:
    """Text keys of the two crossed categories (f_4 with f_6, day of week with f_11) for every impression."""
    df = _cross_input(stacked_filled(spark, base).select(P.id_col, P.day_col, "f_4", "f_6", "f_11"))
    return add_cross_keys(df, P.crosses).select(P.id_col, *[f"{n}_key" for n in P.crosses])


def temporal_split(spark: SparkSession, base: str) -> DataFrame:
    """train / validation / scoring per impression by its day."""
    df = stacked(spark, base).select(P.id_col, P.day_col)
    return split_by_day(df, P.day_col, P.validation_day, P.scoring_day).withColumn(
        P.day_col, F.coalesce(F.col(P.day_col), F.lit(0))
    )


def engaged_label(spark: SparkSession, base: str) -> DataFrame:
    """engaged = 1 when the impression was clicked or installed."""
    df = dataset(spark, base).labelled().select(
        P.id_col, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in P.labels]
    )
    return engaged(df, P.labels)


def engaged_filter(spark: SparkSession, base: str) -> DataFrame:
    """Labelled impressions that were clicked or installed, labels unchanged."""
    df = dataset(spark, base).labelled()
    return filter_engaged(df, P.labels).select(P.id_col, P.day_col, *P.labels)


def feature_selection(spark: SparkSession, base: str) -> DataFrame:
    """Row id, the model's 73 raw features (codes and numbers) and the install label; values unchanged."""
    df = dataset(spark, base).labelled()
    exclude = [*P.excluded, P.click_col, P.shard_col, P.arrival_col]
    feats = feature_columns(df, P.install_col, exclude)
    codes = [c for c in feats if c in P.category_cols]
    numbers = [c for c in feats if c in P.flag_cols or c in P.measure_cols]
    return df.select(
        P.id_col,
        P.day_col,
        F.array(*[F.col(c) for c in codes]).alias("codes"),
        F.array(*[F.col(c) for c in numbers]).alias("numbers"),
        F.col(P.install_col).alias("label"),
    )


def stack_splits(spark: SparkSession, base: str) -> DataFrame:
    """Labelled and scoring impressions stacked by column name; scoring rows have NULL labels."""
    return with_lists(stacked(spark, base), P, keep=(*P.labels, P.shard_col, P.arrival_col))


def engaged_rows(spark: SparkSession, base: str) -> DataFrame:
    """The engaged labelled rows, all columns, for the install-given-engagement stage."""
    return filter_engaged(dataset(spark, base).labelled(), P.labels)
