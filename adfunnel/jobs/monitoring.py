"""Jobs that look at impressions over time and across deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.config import PRESET
from adfunnel.jobs.common import dataset, filled_labelled, stacked_filled
from adfunnel.operators import drift, history

P = PRESET


def category_history(spark: SparkSession, base: str) -> DataFrame:
    """Each impression's categories in the week before its day: rows, install rate, and days since last seen."""
    rows = stacked_filled(spark, base).select(P.id_col, P.day_col, *P.beta_keys)
    out = history.category_history(filled_labelled(spark, base), rows, P.beta_keys, P.install_col, P.day_col, max_broadcast_rows=P.max_broadcast_rows)
    return out.drop(*P.beta_keys)


def delivery_drift(spark: SparkSession, base: str) -> DataFrame:
    """Each delivery file's distance from the other labelled files, feature by feature."""
    ds = dataset(spark, base)
    return drift.delivery_drift(ds.labelled(), ds.scoring(), [c for c in P.feature_cols if c != P.day_col], P.shard_col)
