"""Model jobs: the feature pipeline, boosted-tree training and the prediction files.

These jobs train at rate 0.01 with patience 500 and at most 20,000 rounds; pass
another ``learner`` for a shorter search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.config import PRESET, LearnerSettings
from adfunnel.jobs.common import dataset, filled_labelled, filled_scoring
from adfunnel.operators.funnel import as_predictions, calibrated, stage_product
from adfunnel.operators.metrics import auc as exact_auc
from adfunnel.operators.metrics import log_loss as mean_log_loss
from adfunnel.operators.rows import feature_columns, stack
from adfunnel.plans import funnel
from adfunnel.plans.dataset import build_dataset as build_feature_dataset
from adfunnel.plans.dataset import prepare_rows as prepare
from adfunnel.plans.dataset import write_prepared
from adfunnel.plans.ensemble import blend_models, compare_models
from adfunnel.plans.model import assemble, finite_array, round_metrics, score, train_with_patience
from adfunnel.session import join_path, materialize, work_dir
from adfunnel.sources.tsv import read_predictions, write_predictions

P = PRESET


def _inputs(spark: SparkSession, base: str):
    ds = dataset(spark, base)
    return ds.labelled(), ds.scoring(), ds.cross_codes()


def _write(df: DataFrame, root: str, name: str) -> DataFrame:
    path = join_path(root, name)
    write_predictions(df, path)
    return read_predictions(df.sparkSession, path)


def prepare_rows(spark: SparkSession, base: str) -> DataFrame:
    """Labelled and scoring impressions with the 29 prepared columns (per-file features within each input)."""
    lab, sco, codes = _inputs(spark, base)
    return stack(prepare(lab, codes, P), prepare(sco, codes, P))


def build_dataset(spark: SparkSession, base: str) -> DataFrame:
    """The full feature table: id, split, label and the 178 model features of every labelled and scoring row."""
    lab, sco, codes = _inputs(spark, base)
    return build_feature_dataset(lab, sco, codes, P).rows


def feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Each row's assembled feature vector (as an array) with finite stand-ins for NULL and infinite values."""
    lab, sco, codes = _inputs(spark, base)
    data = build_feature_dataset(lab, sco, codes, P)
    return data.rows.select(P.id_col, "split", "label", finite_array(data.features).alias("features"))


def gbt_score(spark: SparkSession, base: str, learner: LearnerSettings = P.learner) -> DataFrame:
    """Boosted trees on zero-filled raw features; one install probability per distinct scoring id."""
    lab = filled_labelled(spark, base)
    feats = feature_columns(lab, P.install_col, [*P.excluded, P.click_col, P.shard_col, P.arrival_col])
    labelled = lab.withColumn("label", F.col(P.install_col).cast("double"))
    train = assemble(labelled.where(F.col(P.day_col) != P.validation_day), feats, keep=["label"])
    valid = assemble(labelled.where(F.col(P.day_col) == P.validation_day), feats, keep=["label"])
    trained = train_with_patience(train, valid, learner)
    scoring = filled_scoring(spark, base).dropDuplicates([P.id_col])
    scored = score(trained.model, assemble(scoring, feats, keep=[P.id_col]))
    return scored.select(F.col(P.id_col).alias("RowId"), "score")


def _single(spark: SparkSession, base: str, learner: LearnerSettings, fit_on: str = "all") -> funnel.StageResult:
    lab, sco, codes = _inputs(spark, base)
    return funnel.single_stage(lab, sco, codes, learner, P, fit_on=fit_on)


def gbt_validation_curve(spark: SparkSession, base: str, learner: LearnerSettings = P.learner) -> DataFrame:
    """Day-66 log loss and AUC after every boosting round of the single-stage model, up to the rounds trained."""
    stage = _single(spark, base, learner)
    valid = assemble(stage.dataset.split("validation"), stage.dataset.features, keep=["label"])
    return round_metrics(stage.trained.full, valid)


def gbt_early_stopping(spark: SparkSession, base: str, learner: LearnerSettings = P.learner) -> DataFrame:
    """Best round by day-66 log loss, its loss, the rounds a patient trainer ran and the final model's AUC."""
    stage = _single(spark, base, learner)
    t = stage.trained
    a = exact_auc(stage.validation_scores, "label", "score").select("auc").collect()[0]["auc"]
    return spark.createDataFrame(
        [(t.best_round, float(t.best_log_loss), t.rounds_trained, a)],
        "best_round int, best_log_loss double, rounds_trained int, validation_auc double",
    )


def single_stage(spark: SparkSession, base: str, learner: LearnerSettings = P.learner) -> DataFrame:
    """Single-stage install model: writes the prediction file and a day-66 report; returns the file read back."""
    stage = _single(spark, base, learner)
    root = work_dir(spark, "single_stage")
    funnel.validation_report(stage).write.parquet(join_path(root, "validation_report"))
    return _write(stage.predictions, root, "predictions")


def stage1_engaged_model(spark: SparkSession, base: str, learner: LearnerSettings = P.learner) -> DataFrame:
    """Stage 1: probability that each scoring impression is clicked or installed; writes the stage-1 file."""
    stage = funnel.engagement_stage(write_prepared(*_inputs(spark, base), P), learner, P)
    return _write(stage.predictions, work_dir(spark, "stage1"), "stage1")


def stage2_install_given_engaged(spark: SparkSession, base: str, learner: LearnerSettings = P.learner) -> DataFrame:
    """Stage 2: install probability given engagement for every scoring impression; writes the stage-2 file."""
    stage = funnel.conversion_stage(write_prepared(*_inputs(spark, base), P), learner, P)
    return _write(stage.predictions, work_dir(spark, "stage2"), "stage2")


def _funnel(spark: SparkSession, base: str, learner: LearnerSettings, stage1_target: str, w: float | None,
            name: str) -> DataFrame:
    lab, sco, codes = _inputs(spark, base)
    result = funnel.two_stage(lab, sco, codes, learner, P, stage1_target=stage1_target, w=w)
    root = work_dir(spark, name)
    first = _write(result.first.predictions, root, "stage1")
    second = _write(result.second.predictions, root, "stage2")
    product = as_predictions(stage_product(first, second), "RowId", "product")
    final = calibrated(product, w) if w is not None else product
    return _write(final, root, "final")


def two_stage(spark: SparkSession, base: str, learner: LearnerSettings = P.learner) -> DataFrame:
    """Engagement model x install-given-engagement model, joined on RowId and calibrated with w = 0.958."""
    return _funnel(spark, base, learner, "engaged", P.calibration_w, "two_stage")


def two_stage_as_written(spark: SparkSession, base: str, learner: LearnerSettings = P.learner) -> DataFrame:
    """The funnel with installs as stage 1's target too: P(install) x P(install | engaged), uncalibrated."""
    return _funnel(spark, base, learner, P.install_col, None, "two_stage_as_written")


def validation_metrics(spark: SparkSession, base: str, learner: LearnerSettings = P.learner) -> DataFrame:
    """Honest day-66 AUC and log loss: encoders fitted on training days only; with the constant predictor's loss."""
    stage = _single(spark, base, learner, fit_on="train")
    rows = stage.dataset.rows
    rate = rows.where(F.col("split") == "train").agg(F.avg("label")).collect()[0][0]
    vs = stage.validation_scores
    constant = mean_log_loss(vs.withColumn("c", F.lit(float(rate))), "label", "c").select(
        F.col("log_loss").alias("constant_log_loss")
    )
    report = exact_auc(vs, "label", "score").select("rows", "auc").collect()[0]
    loss = mean_log_loss(vs, "label", "score").collect()[0]["log_loss"]
    return constant.select(
        F.lit(report["rows"]).cast("long").alias("rows"),
        F.lit(report["auc"]).cast("double").alias("auc"),
        F.lit(loss).cast("double").alias("log_loss"),
        "constant_log_loss",
    )


def model_comparison(spark: SparkSession, base: str, learner: LearnerSettings = P.learner) -> DataFrame:
    """Day-66 AUC and log loss of the constant, single-stage, two-stage and calibrated two-stage predictions."""
    return compare_models(*_inputs(spark, base), learner, P)


def ensemble_submission(spark: SparkSession, base: str, learner: LearnerSettings = P.learner) -> DataFrame:
    """Boosted trees blended with a neural network: writes a report and the prediction file, returns both members' scores."""
    blend = blend_models(*_inputs(spark, base), learner, P)
    root = work_dir(spark, "ensemble")
    blend.report.write.parquet(join_path(root, "validation_report"))
    scores = materialize(blend.predictions, "ensemble_scores")
    written = _write(as_predictions(scores, P.id_col, "score"), root, "predictions")
    members = scores.select(F.col(P.id_col).alias("RowId"), "tree_score", "network_score")
    return written.join(members, "RowId").withColumn("tree_weight", F.lit(blend.tree_weight))


def model_feature_importance(spark: SparkSession, base: str, learner: LearnerSettings = P.learner) -> DataFrame:
    """Each of the single-stage model's features with its share of the trees' split gain (shares sum to 1)."""
    stage = _single(spark, base, learner)
    weights = stage.trained.model.importance(len(stage.dataset.features)).tolist()
    rows = [(i, name, float(w)) for i, (name, w) in enumerate(zip(stage.dataset.features, weights))]
    return spark.createDataFrame(rows, "position int, feature string, importance double")
