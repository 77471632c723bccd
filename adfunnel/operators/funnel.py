"""Combining stage predictions: pairing by id, multiplying and calibrating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions import calibrate


def stage_product(first: DataFrame, second: DataFrame, id_col: str = "RowId", score: str = "is_installed") -> DataFrame:
    """(id, p1, p2, product) for ids scored by both stages, paired by id and never by position.

    Each side is reduced to one row per id first (a repeated prediction row
    counts once), so the join cannot multiply rows.
    """
    a = first.select(id_col, F.col(score).cast("double").alias("p1")).dropDuplicates([id_col])
    b = second.select(id_col, F.col(score).cast("double").alias("p2")).dropDuplicates([id_col])
    return a.join(b, on=id_col, how="inner").withColumn("product", F.col("p1") * F.col("p2"))


def unpaired_ids(first: DataFrame, second: DataFrame, id_col: str = "RowId") -> DataFrame:
    """(id, missing_from) for ids present in only one of the two prediction sets."""
    a = first.select(id_col).distinct().withColumn("_a", F.lit(True))
    b = second.select(id_col).distinct().withColumn("_b", F.lit(True))
    both = a.join(b, on=id_col, how="full_outer")
    return both.where(F.col("_a").isNull() | F.col("_b").isNull()).select(
        id_col, F.when(F.col("_a").isNull(), "first").otherwise("second").alias("missing_from")
    )


def as_predictions(df: DataFrame, id_col: str, score: Column | str) -> DataFrame:
    """Shape rows as a prediction file: RowId, is_clicked = 0, is_installed = score."""
    s = F.col(score) if isinstance(score, str) else score
    return df.select(
        F.col(id_col).cast("long").alias("RowId"),
        F.lit(0).cast("int").alias("is_clicked"),
        s.cast("double").alias("is_installed"),
    )


def calibrated(df: DataFrame, w: float, score: str = "is_installed") -> DataFrame:
    """Replace ``score`` by its calibration: odds multiplied by ``w``."""
    return df.withColumn(score, calibrate(score, w))
