"""The feature dataset: widths, row counts, and the fitted state reproducing the scoring rows."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from adfunnel.config import PRESET as P
from adfunnel.operators.beta import BetaTargetEncoder
from adfunnel.plans.dataset import build_dataset, prepare_rows, prepared_columns
from adfunnel.sources.tables import DataSet


def test_prepare_rows_appends_29_columns(spark, small_base):
    ds = DataSet(spark, small_base)
    raw = ds.labelled()
    out = prepare_rows(raw, ds.cross_codes())
    added = [c for c in out.columns if c not in raw.columns]
    assert added == prepared_columns() and len(added) == 29
    assert out.count() == raw.count()


def test_build_dataset_shape_and_state(spark, small_base):
    ds = DataSet(spark, small_base)
    data = build_dataset(ds.labelled(), ds.scoring(), ds.cross_codes())
    assert len(data.features) == 178
    rows = data.rows.cache()
    assert rows.count() == ds.labelled().count() + ds.scoring().count()
    splits = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    assert splits["scoring"] == ds.scoring().count()
    assert rows.where((F.col("split") == "scoring") & F.col("label").isNotNull()).count() == 0
    again = data.state.transform(ds.scoring())
    a = sorted(tuple(r) for r in rows.where(F.col("split") == "scoring").select(P.id_col, *data.features).collect())
    b = sorted(tuple(r) for r in again.collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all((u is None and v is None) or u == v or abs(u - v) <= 1e-9 * max(1.0, abs(u)) for u, v in zip(x, y))


def test_fitted_rows_are_encoded_from_other_days(spark):
    rows = [(1, 7, 1), (1, 7, 1), (1, 8, 0), (2, 7, 0), (2, 9, 1), (3, 8, 1), (3, 8, 0), (3, 7, 0)]
    df = spark.createDataFrame(rows, "day int, k long, y int")
    encoder = BetaTargetEncoder(["k"], "y", 2).fit(df)
    got = sorted((r.day, r.k, r.y, round(r.k_mean, 9)) for r in encoder.transform_fitted(df, "y", "day", ["mean"], {}).collect())

    def mean(day, k):
        others = [r for r in rows if r[0] != day]
        prior = sum(r[2] for r in others) / len(others)
        labels = [r[2] for r in others if r[1] == k]
        n, trials = (sum(labels), len(labels)) if labels else (prior, 1)
        return (prior * max(2 - trials, 0) + n) / max(trials, 2)

    assert got == sorted((d, k, y, round(mean(d, k), 9)) for d, k, y in rows)


@pytest.mark.parametrize("fit_on", ["all", "train"])
def test_large_lookups_change_nothing(spark, data_root, fit_on):
    """Shuffle joins on narrow rows give what broadcast joins on full rows give, also for repeated rows."""
    ds = DataSet(spark, os.path.join(data_root, "odd"))
    inputs = ds.labelled(), ds.scoring(), ds.cross_codes()
    small, large = (build_dataset(*inputs, p, fit_on=fit_on) for p in (P, replace(P, max_broadcast_rows=0)))
    assert small.rows.columns == large.rows.columns
    a, b = (sorted(map(tuple, d.rows.select(P.id_col, "split", "label", *d.features).collect()), key=lambda r: r[:2]) for d in (small, large))
    assert len(a) == len(b) == inputs[0].count() + inputs[1].count()
    for x, y in zip(a, b):
        assert all(u == v or (u is not None and v is not None and abs(u - v) <= 1e-9 * max(1.0, abs(u))) for u, v in zip(x, y))
