"""Monitoring jobs equal their SQL, on regular and odd rows, and keep their laws on made-up ones."""

import os

import duckdb
import pytest
from compare import assert_same_rows

from adfunnel.jobs import monitoring, monitoring_sql
from adfunnel.operators.drift import delivery_drift


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    base = os.path.join(data_root, request.param)
    with duckdb.connect() as con:
        for t in ("impressions", "score_impressions"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
        yield base, con


def test_category_history_matches_sql(spark, tables):
    base, con = tables
    assert_same_rows(monitoring.category_history(spark, base), con, monitoring_sql.CATEGORY_HISTORY_SQL)


def test_delivery_drift_matches_sql(spark, tables):
    base, con = tables
    assert_same_rows(monitoring.delivery_drift(spark, base), con, monitoring_sql.DELIVERY_DRIFT_SQL, key=["source_file", "labelled", "feature"])


def test_drift_of_equal_separate_and_missing_values(spark):
    rows = [("a", 1.0, None), ("a", 2.0, 1.0), ("b", 1.0, None), ("b", 2.0, None), ("b", 1.0, None), ("b", 2.0, float("nan"))]
    labelled = spark.createDataFrame(rows, "file string, x double, y double")
    scoring = spark.createDataFrame([("a", 9.0, 1.0)], labelled.schema)
    got = {(r.file, r.labelled, r.feature): tuple(r)[3:] for r in delivery_drift(labelled, scoring, ["x", "y"], "file").collect()}
    assert got == {("a", True, "x"): (0, 0, 0), ("b", True, "x"): (0, 0, 0), ("a", False, "x"): (0, 0, 1),
                   ("a", True, "y"): (0.5, 1, None), ("b", True, "y"): (1, 0.5, None), ("a", False, "y"): (0, 5 / 6, 0)}
    alone = delivery_drift(labelled.where("file = 'a'"), scoring.limit(0), ["x"], "file").collect()
    assert [tuple(r)[3:] for r in alone] == [(0, None, None)]
