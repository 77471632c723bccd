"""Explicit schemas of the impression tables; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

from adfunnel.config import PRESET, Preset


def impressions_schema(preset: Preset = PRESET, labelled: bool = True) -> T.StructType:
    """Schema of a labelled (or, with ``labelled=False``, scoring) impressions table."""
    fields = [
        T.StructField(preset.id_col, T.LongType()),
        T.StructField(preset.day_col, T.IntegerType()),
    ]
    fields += [T.StructField(c, T.LongType()) for c in preset.category_cols]
    fields += [T.StructField(c, T.DoubleType()) for c in (*preset.flag_cols, *preset.measure_cols)]
    if labelled:
        fields += [
            T.StructField(preset.click_col, T.IntegerType()),
            T.StructField(preset.install_col, T.IntegerType()),
        ]
    fields += [
        T.StructField(preset.shard_col, T.StringType()),
        T.StructField(preset.arrival_col, T.TimestampType()),
    ]
    return T.StructType(fields)


CROSS_CODES_SCHEMA = T.StructType(
    [
        T.StructField("dictionary", T.StringType()),
        T.StructField("cross_key", T.StringType()),
        T.StructField("code", T.LongType()),
    ]
)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("RowId", T.LongType()),
        T.StructField("is_clicked", T.IntegerType()),
        T.StructField("is_installed", T.DoubleType()),
    ]
)

STAGE_SCORES_SCHEMA = T.StructType([*PREDICTION_SCHEMA.fields, T.StructField("stage", T.IntegerType())])
