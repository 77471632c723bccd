"""Data and score quality jobs: label rates, delivery profiles and validation-day metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.config import PRESET
from adfunnel.functions import calibrate, clip_probability
from adfunnel.jobs.common import dataset, filled_labelled
from adfunnel.operators.beta import BetaTargetEncoder
from adfunnel.operators.metrics import auc as exact_auc
from adfunnel.operators.metrics import auc_approx as binned_auc
from adfunnel.operators.metrics import log_loss as mean_log_loss
from adfunnel.operators.metrics import score_counts

P = PRESET


def daily_label_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per labelled day: rows, clicks, installs and the click, install and install-given-click rates."""
    df = dataset(spark, base).labelled()
    c = F.coalesce(F.col(P.click_col), F.lit(0))
    i = F.coalesce(F.col(P.install_col), F.lit(0))
    return label_rates(df.select(P.day_col, c.alias("c"), i.alias("i")), P.day_col)


def label_rates(df: DataFrame, day: str) -> DataFrame:
    """Rates per ``day`` from columns ``c`` (clicked) and ``i`` (installed), both 0/1."""
    return (
        df.groupBy(day)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("c").cast("long").alias("clicks"),
            F.sum("i").cast("long").alias("installs"),
            F.sum(F.when(F.col("c") == 1, F.col("i")).otherwise(0)).cast("long").alias("_ic"),
        )
        .select(
            day, "rows", "clicks", "installs",
            (F.col("clicks") / F.col("rows")).alias("click_rate"),
            (F.col("installs") / F.col("rows")).alias("install_rate"),
            F.when(F.col("clicks") > 0, F.col("_ic") / F.col("clicks")).alias("install_given_click"),
        )
    )


def shard_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per delivery file: rows, distinct ids, repeated rows, day range and whether it is labelled."""
    ds = dataset(spark, base)
    cols = [P.shard_col, P.id_col, P.day_col]
    both = ds.labelled().select(*cols, F.lit(True).alias("labelled")).unionByName(
        ds.scoring().select(*cols, F.lit(False).alias("labelled"))
    )
    return both.groupBy(P.shard_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(P.id_col).alias("distinct_ids"),
        F.min(P.day_col).alias("min_day"),
        F.max(P.day_col).alias("max_day"),
        F.max("labelled").alias("labelled"),
    ).select(
        P.shard_col, "rows", "distinct_ids", (F.col("rows") - F.col("distinct_ids")).alias("repeated_rows"),
        "min_day", "max_day", "labelled",
    )


def validation_scores(spark: SparkSession, base: str, key: str = "f_4") -> DataFrame:
    """Day-66 rows with a deterministic score: the key's smoothed install rate fitted on other days.

    The rate is rounded to 9 decimals so that equal rates tie exactly.
    """
    lab = filled_labelled(spark, base)
    model = BetaTargetEncoder([key], P.install_col, P.min_count).fit(lab.where(F.col(P.day_col) != P.validation_day))
    val = lab.where(F.col(P.day_col) == P.validation_day).select(P.install_col, key)
    enc = model.transform(val, stats=("mean",), impute=False)
    return enc.select(F.col(P.install_col).alias("y"), F.round(F.col(f"{key}_mean"), 9).alias("q"))


def auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact day-66 AUC of the f_4 smoothed install rate (ties count half)."""
    return exact_auc(validation_scores(spark, base), "y", "q")


def auc_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate day-66 AUC of the same score from quantile bins, without a global sort."""
    return binned_auc(validation_scores(spark, base), "y", "q")


def log_loss(spark: SparkSession, base: str) -> DataFrame:
    """Mean day-66 binary log loss of the f_4 smoothed install rate."""
    return mean_log_loss(validation_scores(spark, base), "y", "q")


def calibration_weight_fit(spark: SparkSession, base: str, lo: int = 500, hi: int = 2000, scale: int = 1000) -> DataFrame:
    """Grid-search w in lo/scale..hi/scale (step 1/scale) minimising day-66 log loss of calibrated scores.

    Rows are first reduced to one row per distinct score with positive and
    negative counts; each is expanded over the grid and the losses are summed
    per grid value, with partial aggregation before the shuffle.
    """
    counts = score_counts(validation_scores(spark, base), "y", "q")
    grid = F.sequence(F.lit(lo), F.lit(hi))
    per_w = counts.select("pos", "neg", "score", F.explode(grid).alias("_k")).withColumn(
        "w", F.col("_k") / F.lit(float(scale))
    )
    qw = clip_probability(calibrate("score", F.col("w")))
    losses = per_w.groupBy("w").agg(
        F.sum(-(F.col("pos") * F.log(qw) + F.col("neg") * F.log(F.lit(1.0) - qw))).alias("_loss"),
        F.sum(F.col("pos") + F.col("neg")).alias("_rows"),
    ).withColumn("loss", F.col("_loss") / F.col("_rows"))
    # one row per grid value: the final pick aggregates a table of bounded size
    return losses.agg(
        F.min_by("w", F.struct("loss", "w")).alias("w"),
        F.min("loss").alias("log_loss"),
        F.max(F.when(F.col("w") == 1.0, F.col("loss"))).alias("log_loss_uncalibrated"),
    )
