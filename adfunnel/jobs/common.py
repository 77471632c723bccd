"""Shared input preparation for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.config import PRESET, Preset
from adfunnel.operators.rows import fill_missing, stack
from adfunnel.sources.tables import DataSet


def dataset(spark: SparkSession, base: str, preset: Preset = PRESET) -> DataSet:
    return DataSet(spark, base, preset)


def filled_labelled(spark: SparkSession, base: str, preset: Preset = PRESET) -> DataFrame:
    """Labelled impressions with every missing number, key and label as 0."""
    ds = dataset(spark, base, preset)
    return fill_missing(ds.labelled())


def filled_scoring(spark: SparkSession, base: str, preset: Preset = PRESET) -> DataFrame:
    """Scoring impressions with every missing number and key as 0."""
    ds = dataset(spark, base, preset)
    return fill_missing(ds.scoring())


def stacked(spark: SparkSession, base: str, preset: Preset = PRESET, source_col: str | None = None) -> DataFrame:
    """Labelled and scoring impressions stacked by name; scoring rows have NULL labels.

    With ``source_col``, a column says which input each row came from
    ('labelled' or 'scoring').
    """
    ds = dataset(spark, base, preset)
    lab, sco = ds.labelled(), ds.scoring()
    if source_col:
        lab = lab.withColumn(source_col, F.lit("labelled"))
        sco = sco.withColumn(source_col, F.lit("scoring"))
    return stack(lab, sco)


def stacked_filled(spark: SparkSession, base: str, preset: Preset = PRESET, source_col: str | None = None) -> DataFrame:
    """The stacked population with missing feature values as 0 (labels stay as they are)."""
    df = stacked(spark, base, preset, source_col)
    return fill_missing(df, [preset.id_col, *preset.feature_cols])
