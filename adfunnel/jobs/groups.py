"""Group-relative feature jobs over the stacked labelled and scoring impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.config import PRESET
from adfunnel.jobs.common import filled_labelled, filled_scoring, stacked_filled
from adfunnel.operators.groups import (
    feature_names,
    group_features,
    group_statistics,
    pair_features,
    pair_median_method,
    relative_names,
    stat_names,
)
from adfunnel.operators.rows import filter_engaged, quantize, stack

P = PRESET
_CONTINUOUS = [c for c in P.measure_cols if P.continuous(c)]


def _quantized_population(spark: SparkSession, base: str, cols) -> DataFrame:
    df = stacked_filled(spark, base).select(P.id_col, P.shard_col, *cols)
    steps = {c: s for c, s in P.steps.items() if c in cols}
    return quantize(df, steps)


def group_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per f_4 over all impressions: rows, mean, exact median, sample std, max and min of quantized f_54."""
    df = _quantized_population(spark, base, ["f_4", "f_54"])
    return group_statistics(df, "f_4", "f_54", with_shape=False)


def group_relative(spark: SparkSession, base: str) -> DataFrame:
    """Each impression's quantized f_54 relative to its f_4 group: ratios, centred value and z-score."""
    df = _quantized_population(spark, base, ["f_4", "f_54"])
    out = group_features(df, "f_4", "f_54")
    return out.select(P.id_col, *relative_names("f_4", "f_54").values())


def group_shape(spark: SparkSession, base: str) -> DataFrame:
    """Per f_4: median - mean, its absolute value, median / mean and std / mean of quantized f_54."""
    df = _quantized_population(spark, base, ["f_4", "f_54"])
    n = stat_names("f_4", "f_54")
    return group_statistics(df, "f_4", "f_54").select("f_4", n["mf1_1"], n["mf1_2"], n["mf2"], n["cv"])


def _pairs_features(df: DataFrame, pairs, scope=()) -> DataFrame:
    medians = {v: pair_median_method(v, _CONTINUOUS) for _, v in pairs}
    return pair_features(df, pairs, scope=scope, medians=medians)


def group_features_by_shard(spark: SparkSession, base: str) -> DataFrame:
    """Thirteen features for (f_11, f_71) and (f_13, f_74), grouped within each delivery file."""
    cols = sorted({c for pair in P.shard_pairs for c in pair})
    df = _quantized_population(spark, base, cols)
    out = _pairs_features(df, P.shard_pairs, scope=[P.shard_col])
    return out.select(P.id_col, P.shard_col, *[c for k, v in P.shard_pairs for c in feature_names(k, v)])


def group_features_global(spark: SparkSession, base: str) -> DataFrame:
    """Thirteen features for each of the four global pairs over all impressions together."""
    cols = sorted({c for pair in P.global_pairs for c in pair})
    df = _quantized_population(spark, base, cols)
    out = _pairs_features(df, P.global_pairs)
    return out.select(P.id_col, *[c for k, v in P.global_pairs for c in feature_names(k, v)])


def group_features_engaged(spark: SparkSession, base: str) -> DataFrame:
    """Per f_4 over engaged labelled rows plus all scoring rows: rows, mean, median and std of quantized f_54."""
    eng = filter_engaged(filled_labelled(spark, base), P.labels).select("f_4", "f_54")
    df = quantize(stack(eng, filled_scoring(spark, base).select("f_4", "f_54")), {"f_54": P.steps["f_54"]})
    n = stat_names("f_4", "f_54")
    return group_statistics(df, "f_4", "f_54", with_shape=False).select(
        "f_4", "rows", n["mean"], n["median"], n["std"]
    )


def group_median_approx(spark: SparkSession, base: str) -> DataFrame:
    """Per f_6: exact row count and an approximate median (rank error under 1%) of unquantized f_68."""
    df = stacked_filled(spark, base).select("f_6", "f_68")
    return df.groupBy("f_6").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("f_68", 0.5, 10000).cast("double").alias("f_6_f_68_median_approx"),
    )
