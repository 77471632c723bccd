"""Tuning jobs: losses equal their SQL, and steps are found without a list of them."""

import os
from collections import Counter

import duckdb
import numpy as np
import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from adfunnel.config import PRESET
from adfunnel.jobs import tuning, tuning_sql
from adfunnel.operators import tuning as tuning_operators
from adfunnel.operators.steps import find_steps


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_losses_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW impressions AS SELECT * FROM read_parquet('{base}/impressions.parquet')")
    assert_same_rows(tuning.min_count_search(spark, base), con, tuning_sql.MIN_COUNT_SEARCH_SQL, key=["key_column", "min_count"])
    assert_same_rows(tuning.cross_candidates(spark, base), con, tuning_sql.CROSS_CANDIDATES_SQL, key=["col_a", "col_b"])


def test_pairs_are_counted_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(tuning_operators, "ROWS_AT_ONCE", 40)
    rows = [(i % 3, None if i % 7 == 0 else -(2**62) + i % 5, 2**40 * (i % 4), i % 2) for i in range(700)]
    df = spark.createDataFrame(rows, "x long, y long, z long, n long")
    want = Counter()
    for *values, n in rows:
        for a in range(3):
            for b in range(a, 3):
                want[a, b, values[a], values[b]] += n
    got = [tuple(r) for r in tuning_operators.pair_counts(df, ["x", "y", "z"], ["n"]).collect()]
    assert len(got) == len(want) and {r[:4]: r[4] for r in got} == dict(want)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_preset_steps_are_found(spark, data_root, folder):
    found = {r.measure: r.step for r in tuning.measure_steps(spark, os.path.join(data_root, folder)).collect()}
    assert set(found) == set(PRESET.measure_cols)
    for column, step in found.items():
        assert step == (pytest.approx(PRESET.steps[column], rel=1e-4) if column in PRESET.steps else None), column


def test_steps_of_made_up_columns(spark):
    rng = np.random.default_rng(1)
    n = 30_000
    outlier = rng.random(n) < 0.005
    columns = {
        "units": np.where(outlier, rng.random(n) * 900, rng.integers(0, 9, n) * 0.25),
        "rounded": np.round(rng.integers(0, 60, n) * 0.03856407, 6),
        "wide": rng.integers(-5000, 5000, n) * 37.38457512,
        "rare": np.where(rng.random(n) < 0.03, rng.integers(1, 5, n) * 1.7, 0.0),
        "even": np.where(rng.random(n) < 0.002, 3.0, rng.integers(0, 40, n) * 2.0),
        "fine": rng.integers(0, 900, n) * 0.004,
        "free": rng.random(n) * 50,
        "zeros": np.where(outlier, 7.3, 0.0),
        "none": np.where(outlier, np.inf, np.nan),
    }
    rows = list(zip(*(c.tolist() for c in columns.values())))
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).withColumn("none", F.when(F.col("units") > 1, F.col("none")))
    want = {"units": 0.25, "rounded": 0.03856407, "wide": 37.38457512, "rare": 1.7, "even": 2.0, "fine": None, "free": None, "zeros": None, "none": None}
    got = {r.measure: r.step for r in find_steps(df, list(columns)).collect()}
    for c, step in want.items():
        assert got[c] == (pytest.approx(step, rel=1e-4) if step else None), c


def test_steps_of_no_rows(spark):
    row = find_steps(spark.createDataFrame([], "x double"), ["x"]).first()
    assert (row.value_count, row.step) == (0, None)
