"""Readers of the impression data set's Parquet tables, always with an explicit schema.

Parquet scans keep predicate pushdown and column pruning: callers select the
columns they need and Catalyst prunes the scan to them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adfunnel.config import PRESET, Preset
from adfunnel.sources.schemas import (
    CROSS_CODES_SCHEMA,
    STAGE_SCORES_SCHEMA,
    impressions_schema,
)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under a data set folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_impressions(spark: SparkSession, path: str, preset: Preset = PRESET) -> DataFrame:
    """Labelled impressions at ``path`` (a Parquet file or folder)."""
    return spark.read.schema(impressions_schema(preset, labelled=True)).parquet(path)


def read_scoring(spark: SparkSession, path: str, preset: Preset = PRESET) -> DataFrame:
    """Scoring-day impressions at ``path``: the labelled schema without labels."""
    return spark.read.schema(impressions_schema(preset, labelled=False)).parquet(path)


def read_cross_codes(spark: SparkSession, path: str) -> DataFrame:
    """Crossed-key dictionaries: (dictionary, cross_key, code)."""
    return spark.read.schema(CROSS_CODES_SCHEMA).parquet(path)


def read_stage_scores(spark: SparkSession, path: str) -> DataFrame:
    """Stage prediction rows: (RowId, is_clicked, is_installed, stage)."""
    return spark.read.schema(STAGE_SCORES_SCHEMA).parquet(path)


class DataSet:
    """The four tables of one impression data set folder."""

    def __init__(self, spark: SparkSession, base: str, preset: Preset = PRESET):
        self.spark = spark
        self.base = base
        self.preset = preset

    def labelled(self) -> DataFrame:
        return read_impressions(self.spark, table_path(self.base, "impressions"), self.preset)

    def scoring(self) -> DataFrame:
        return read_scoring(self.spark, table_path(self.base, "score_impressions"), self.preset)

    def cross_codes(self) -> DataFrame:
        return read_cross_codes(self.spark, table_path(self.base, "cross_codes"))

    def stage_scores(self) -> DataFrame:
        return read_stage_scores(self.spark, table_path(self.base, "stage_scores"))
