"""Model jobs end to end on the smallest tables with a short boosting budget."""

import math

import pytest

from adfunnel.config import LearnerSettings
from adfunnel.jobs import models
from adfunnel.plans.ensemble import best_weight
from adfunnel.sources.tables import DataSet

SMALL = LearnerSettings(step_size=0.3, max_rounds=30, patience=5, max_bins=32)


def test_feature_importance_shares(spark, small_base):
    rows = models.model_feature_importance(spark, small_base, SMALL).collect()
    assert len(rows) == 178
    assert all(r.importance >= 0 for r in rows)
    assert sum(r.importance for r in rows) == pytest.approx(1.0)


def test_funnel_jobs_score_every_scoring_id_once(spark, small_base):
    ids = {r.f_0 for r in DataSet(spark, small_base).scoring().select("f_0").distinct().collect()}
    final = {r.RowId: r.is_installed for r in models.two_stage_as_written(spark, small_base, SMALL).collect()}
    first = {r.RowId: r.is_installed for r in models.stage1_engaged_model(spark, small_base, SMALL).collect()}
    assert set(final) == ids and set(first) == ids
    assert all(0.0 <= v <= 1.0 for v in final.values())
    assert all(0.0 <= v <= 1.0 for v in first.values())


def test_comparison_keeps_its_laws(spark, small_base):
    rows = {r.model: r for r in models.model_comparison(spark, small_base, SMALL).collect()}
    assert set(rows) == {"constant", "single_stage", "two_stage", "two_stage_calibrated"}
    day = DataSet(spark, small_base).labelled().where("f_1 = 66").count()
    assert all(r.rows == day for r in rows.values())
    assert rows["constant"].auc == 0.5
    assert rows["two_stage"].auc == pytest.approx(rows["two_stage_calibrated"].auc)


def test_blend_is_no_worse_than_its_members(spark, small_base):
    rows = models.ensemble_submission(spark, small_base, SMALL).collect()
    ids = {r.f_0 for r in DataSet(spark, small_base).scoring().select("f_0").distinct().collect()}
    assert {r.RowId for r in rows} == ids and len(rows) == len(ids)
    t = rows[0].tree_weight
    assert 0 <= t <= 1
    assert all(r.is_installed == pytest.approx(t * r.tree_score + (1 - t) * r.network_score) for r in rows)


def test_best_weight_finds_the_lowest_loss(spark):
    scores = spark.createDataFrame([(1, 0.9, 0.2), (0, 0.6, 0.3), (1, 0.3, 0.9), (0, 0.2, 0.4)], "label int, a double, b double")
    t, loss = best_weight(scores, "label", "a", "b")

    def at(t):
        q = [(y, t * a + (1 - t) * b) for y, a, b in scores.collect()]
        return -sum(math.log(p if y else 1 - p) for y, p in q) / len(q)

    assert loss == pytest.approx(at(t)) and loss <= min(at(i / 1000) for i in range(1001)) + 1e-9
