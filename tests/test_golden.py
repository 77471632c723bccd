"""Small hand-computed tables: rounding ties, zero means, one-row groups, alpha*beta = 0, funnel and metrics."""

import math

import pytest
from pyspark.sql import functions as F

from adfunnel.functions import any_positive, calibrate, cross_key, cycle_position, quantized
from adfunnel.operators.beta import BetaTargetEncoder, impute_median
from adfunnel.operators.crosses import encode_cross, fit_dictionary
from adfunnel.operators.funnel import stage_product
from adfunnel.operators.groups import feature_names, group_features
from adfunnel.operators.rows import fill_missing, filter_engaged, split_by_day


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if math.isinf(b):
        return a == b
    return abs(a - b) <= tol


def test_row_operators(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (5.0,), (-3.0,), (None,)], "x double")
    got = [r.q for r in fill_missing(df).select(quantized("x", 2.0).alias("q")).collect()]
    assert got == [0.0, 2.0, 2.0, -2.0, 0.0]
    days = spark.createDataFrame([(66,), (67,), (-1,)], "d int")
    assert [r.c for r in days.select(cycle_position("d").alias("c")).collect()] == [3, 4, 6]
    keys = spark.createDataFrame([(3, 5), (5, 3)], "a long, b long").withColumn("k", cross_key("a", "b"))
    assert [r.k for r in keys.collect()] == ["3@5", "5@3"]
    entries = spark.createDataFrame([("3@5", 0)], "cross_key string, code long")
    assert [r.c for r in encode_cross(keys, "k", entries, "c").orderBy("a").collect()] == [0, -1]
    empty = spark.createDataFrame([], "cross_key string, code long")
    assert [r.c for r in encode_cross(keys, "k", empty, "c").collect()] == [-1, -1]
    labels = spark.createDataFrame([(0, 0), (1, 0), (0, 1), (1, 1)], "c int, i int")
    assert [r.e for r in labels.select(any_positive("c", "i").alias("e")).collect()] == [0, 1, 1, 1]
    assert filter_engaged(labels, ["c", "i"]).count() == 3
    split = split_by_day(spark.createDataFrame([(65,), (66,), (67,), (68,)], "f_1 int"))
    assert [r.split for r in split.collect()] == ["train", "validation", "scoring", "train"]


def test_dictionary_codes_are_dense_in_byte_order(spark):
    keys = spark.createDataFrame([("b@1",), ("a@2",), ("10@3",), ("9@3",), ("a@2",)], "cross_key string")
    codes = {r.cross_key: r.code for r in fit_dictionary(keys).collect()}
    assert codes == {"10@3": 0, "9@3": 1, "a@2": 2, "b@1": 3}


GROUPS = [
    ("a", 1.0, [4, 2, 4.358899, 9, 1, 0.249999, 0.499998, -3, -0.688247, -2, 2, 0.5, 1.089725]),
    ("a", 2.0, [4, 2, 4.358899, 9, 1, 0.499999, 0.999995, -2, -0.458831, -2, 2, 0.5, 1.089725]),
    ("a", 9.0, [4, 2, 4.358899, 9, 1, 2.249994, 4.499978, 5, 1.147079, -2, 2, 0.5, 1.089725]),
    ("b", 5.0, [5, 5, None, 5, 5, 0.999998, 0.999998, 0, None, 0, 0, 1, None]),
    ("c", -1.0, [0, 0, 1.414214, 1, -1, -100000, -100000, -1, -0.707107, 0, 0, None, math.inf]),
    ("c", 1.0, [0, 0, 1.414214, 1, -1, 100000, 100000, 1, 0.707107, 0, 0, None, math.inf]),
]


@pytest.mark.parametrize("median", ["exact", "ranked"])
def test_group_features_table(spark, median):
    df = spark.createDataFrame([(k, x) for k, x, _ in GROUPS], "key string, x double")
    out = group_features(df.withColumn("key_id", F.ascii("key").cast("long")), "key_id", "x", median=median)
    names = feature_names("key_id", "x")
    got = {(r["key_id"], r["x"]): [r[n] for n in names] for r in out.collect()}
    for k, x, expected in GROUPS:
        row = got[(ord(k), x)]
        assert all(close(a, b) for a, b in zip(row, expected)), (k, x, row)


def _beta_rows(spark):
    # counts (n, N): a (1, 2), b (4, 4), c (1, 6), d (0, 1); prior 6/13
    rows = [("a", 1), ("a", 0), *[("b", 1)] * 4, ("c", 1), *[("c", 0)] * 5, ("d", 0)]
    return spark.createDataFrame([(ord(k), y) for k, y in rows], "key long, y int")


BETA = {
    ord("a"): [0.480769, 0.461538, 0.476923, 0.049926, -0.034427, -2.791667],
    ord("b"): [1, 1.5, 1.1, 0, math.inf, None],
    ord("c"): [0.166667, 0, 0.125, 0.019841, -0.676123, -2.854167],
    ord("d"): [0.346154, 0.192308, 0.315385, 0.045266, -0.289241, -2.791667],
    0: [0.461538, 0.423077, 0.453846, 0.049704, -0.069007, -2.791667],
}
STATS = ["mean", "mode", "median", "var", "skewness", "kurtosis"]


def test_beta_table_and_imputation(spark):
    rows = _beta_rows(spark)
    model = BetaTargetEncoder(["key"], "y", min_count=4).fit(rows)
    assert close(model.prior, 6 / 13)
    probe = spark.createDataFrame([(k,) for k in BETA], "key long")
    raw = {r["key"]: [r[f"key_{s}"] for s in STATS] for r in model.transform(probe, STATS, impute=False).collect()}
    for k, expected in BETA.items():
        assert all(close(a, b) for a, b in zip(raw[k], expected)), (k, raw[k])
    filled = model.transform(rows, STATS)
    b_kurt = {r["key_kurtosis"] for r in filled.where(F.col("key") == ord("b")).collect()}
    assert all(close(v, -2.854167) for v in b_kurt)
    only_b = model.transform(rows.where(F.col("key") == ord("b")), STATS)
    assert {r["key_kurtosis"] for r in only_b.collect()} == {None}


def test_general_median_imputation(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,), (10.0,), (4.0,)], "x double")
    assert [r.x for r in impute_median(df, ["x"]).collect()] == [1.0, 3.5, 3.0, 10.0, 4.0]
