"""Compare the install models on the validation day, and blend boosted trees with a neural network.

All models here are judged by the validation day, so their encodings leave out its
labels, and a training row's encodings those of its own day.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.config import PRESET, LearnerSettings, Preset
from adfunnel.functions import calibrate, clip_probability
from adfunnel.operators.metrics import grouped_auc
from adfunnel.plans.dataset import encode_prepared, write_prepared
from adfunnel.plans.funnel import StageResult, conversion_stage, engagement_stage, fit_stage
from adfunnel.plans.model import assemble
from adfunnel.session import materialize

HIDDEN_LAYERS = (32, 16)
EPOCHS = 100


def binary_loss(label: str, q: F.Column) -> F.Column:
    """One row's log loss for the predicted probability ``q``."""
    q = clip_probability(q)
    return -F.log(F.when(F.col(label) == 1, q).otherwise(F.lit(1.0) - q))


def compare_models(labelled: DataFrame, scoring: DataFrame, dictionaries: DataFrame, learner: LearnerSettings,
                   preset: Preset = PRESET) -> DataFrame:
    """(model, rows, auc, log_loss) of four predictions for every validation-day row, engaged or not.

    They are the training days' install rate, the single-stage model, the product
    of the two stages, and that product calibrated.
    """
    prepared = write_prepared(labelled, scoring, dictionaries, preset)
    with ThreadPoolExecutor(max_workers=3) as pool:
        single_job = pool.submit(engagement_stage, prepared, learner, preset, preset.install_col, "train")
        first_job = pool.submit(engagement_stage, prepared, learner, preset, "engaged", "train")
        second_job = pool.submit(conversion_stage, prepared, learner, preset, "train", True)
        single, first, second = single_job.result(), first_job.result(), second_job.result()
    on_day = F.col(preset.day_col) == preset.validation_day
    rate = prepared.labelled.where(~on_day).agg(F.avg(preset.install_col)).first()[0]
    rows = prepared.labelled.where(on_day).select(preset.id_col, F.col(preset.install_col).alias("label"))
    for name, stage, split in (("single", single, "validation"), ("p1", first, "validation"), ("p2", second, "evaluation")):
        rows = rows.join(stage.scores_by_id(split).withColumnRenamed("score", name), preset.id_col)
    product = F.col("p1") * F.col("p2")
    scores = {"constant": F.lit(rate), "single_stage": F.col("single"), "two_stage": product, "two_stage_calibrated": calibrate(product, preset.calibration_w)}
    models = F.explode(F.array(*[F.struct(F.lit(name).alias("model"), q.cast("double").alias("score")) for name, q in scores.items()]))
    scored = materialize(rows.select("label", models.alias("m")).select("label", "m.*"), "compared_scores")
    losses = scored.groupBy("model").agg(F.avg(binary_loss("label", F.col("score"))).alias("log_loss"))
    return grouped_auc(scored, "model", "label", "score").join(losses, "model").select("model", "rows", "auc", "log_loss")


def fit_network(rows: DataFrame, features: list[str], seed: int) -> PipelineModel:
    """A neural network on standardized logarithms, in which infinite and missing values stay moderate."""
    layers = [len(features), *HIDDEN_LAYERS, 2]
    network = MultilayerPerceptronClassifier(layers=layers, maxIter=EPOCHS, featuresCol="scaled", seed=seed)
    return Pipeline(stages=[StandardScaler(inputCol="logs", outputCol="scaled", withMean=True), network]).fit(rows)


def _with_logs(rows: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    logs = F.transform("features", lambda x: F.signum(x) * F.log1p(F.abs(x)))
    return assemble(rows, features, keep=keep).withColumn("logs", array_to_vector(logs))


def best_weight(scores: DataFrame, label: str, first: str, second: str) -> tuple[float, float]:
    """The share t of ``first`` with the lowest log loss of t * first + (1 - t) * second, and that loss.

    The loss is convex in t.  A pass compares 21 shares at once, and the next one
    looks between the neighbours of the best; 0 and 1 stay among them.
    """
    low, high, best = 0.0, 1.0, (0.0, float("inf"))
    for _ in range(4):
        shares = sorted({0.0, 1.0, best[0], *(low + (high - low) * i / 20 for i in range(21))})
        losses = scores.agg(*[F.avg(binary_loss(label, t * F.col(first) + (1 - t) * F.col(second))).alias(str(i)) for i, t in enumerate(shares)]).first()
        at = min(range(len(shares)), key=lambda i: losses[i])
        best = shares[at], losses[at]
        low, high = shares[max(at - 1, 0)], shares[min(at + 1, len(shares) - 1)]
    return best


@dataclass
class Blend:
    trees: StageResult
    tree_weight: float
    predictions: DataFrame  # id, tree_score, network_score, score for every distinct scoring id
    report: DataFrame  # model, log_loss on the validation day


def blend_models(labelled: DataFrame, scoring: DataFrame, dictionaries: DataFrame, learner: LearnerSettings, preset: Preset = PRESET) -> Blend:
    """Boosted trees and a neural network on the same features, mixed in the share that suits the validation day best."""
    trees = fit_stage(encode_prepared(write_prepared(labelled, scoring, dictionaries, preset), preset, fit_on="train"), learner, preset)
    data = trees.dataset
    train = _with_logs(data.split("train"), data.features, ["label"])
    network = fit_network(train.repartition(train.sparkSession.sparkContext.defaultParallelism).persist(), data.features, learner.seed)

    def network_scores(split: str) -> DataFrame:
        rows = data.split(split).dropDuplicates([preset.id_col])
        scored = network.transform(_with_logs(rows, data.features, [preset.id_col]))
        return scored.select(preset.id_col, vector_to_array("probability")[1].alias("network_score"))

    def both(split: str) -> DataFrame:
        return trees.scores_by_id(split).withColumnRenamed("score", "tree_score").join(network_scores(split), preset.id_col)

    day = materialize(data.split("validation").select(preset.id_col, "label").join(both("validation"), preset.id_col), "blend_validation")
    if day.isEmpty():
        raise ValueError("no validation-day rows to choose the weight by")
    t, loss = best_weight(day, "label", "tree_score", "network_score")
    members = day.agg(*[F.avg(binary_loss("label", F.col(c))) for c in ("tree_score", "network_score")]).first()
    report = day.sparkSession.createDataFrame([("trees", members[0]), ("network", members[1]), ("blend", loss)], "model string, log_loss double")
    mixed = t * F.col("tree_score") + (1 - t) * F.col("network_score")
    return Blend(trees, t, both("scoring").withColumn("score", mixed), report)
