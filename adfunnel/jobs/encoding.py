"""Target-encoding jobs: prior, counts, Beta posterior statistics and their use on rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.config import PRESET
from adfunnel.functions import div
from adfunnel.jobs.common import filled_labelled, filled_scoring
from adfunnel.operators.beta import (
    STATISTICS,
    BetaEncoderModel,
    BetaTargetEncoder,
    posterior,
    statistic,
)
from adfunnel.operators.rows import filter_engaged, split_label, stack
from adfunnel.session import work_dir

P = PRESET


def _fit(df: DataFrame, keys=P.beta_keys, target: str = P.install_col, min_count: int = P.min_count) -> BetaEncoderModel:
    return BetaTargetEncoder(keys, target, min_count).fit(df)


def scoring_install_rate(spark: SparkSession, base: str) -> DataFrame:
    """Each scoring impression's smoothed f_4 install rate, shaped as a prediction file.

    The smallest complete job: fit the f_4 encoder on labelled rows (min count
    1000), attach it to the distinct scoring impressions and emit
    RowId / is_clicked = 0 / is_installed = rate.
    """
    model = _fit(filled_labelled(spark, base), keys=("f_4",))
    scoring = filled_scoring(spark, base).select(P.id_col, "f_4").dropDuplicates([P.id_col])
    enc = model.transform(scoring, stats=("mean",), impute=False)
    return enc.select(
        F.col(P.id_col).alias("RowId"), F.lit(0).alias("is_clicked"), F.col("f_4_mean").alias("is_installed")
    )


def target_prior(spark: SparkSession, base: str) -> DataFrame:
    """Install prior over all labelled rows: rows, installs, prior = installs / rows."""
    df = filled_labelled(spark, base)
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.sum(P.install_col).cast("long").alias("installs")
    ).withColumn("prior", F.col("installs") / F.col("rows"))


def target_counts(spark: SparkSession, base: str) -> DataFrame:
    """Installs (successes) and labelled rows (trials) per f_4 category."""
    df = filled_labelled(spark, base)
    return df.groupBy("f_4").agg(
        F.sum(P.install_col).cast("long").alias("successes"), F.count(F.lit(1)).alias("trials")
    )


def fit_beta_encoder(spark: SparkSession, base: str) -> DataFrame:
    """Fit the encoder for f_4, f_6, f_13, f_15 on all labelled rows, save its state and read it back."""
    model = _fit(filled_labelled(spark, base))
    path = work_dir(spark, "beta_encoder_state")
    model.save(path)
    return BetaEncoderModel.load(spark, path).state()


def beta_unseen(spark: SparkSession, base: str) -> DataFrame:
    """Scoring rows with their f_4 counts; unseen categories get the prior as successes and one trial."""
    model = _fit(filled_labelled(spark, base), keys=("f_4",))
    scoring = filled_scoring(spark, base).select(P.id_col, "f_4")
    att = model.attach(scoring, "f_4")
    return att.select(
        P.id_col, "f_4", F.col("_f_4_seen").alias("seen"),
        F.col("_f_4_succ").alias("successes"), F.col("_f_4_trials").alias("trials"),
    )


def beta_posterior(spark: SparkSession, base: str) -> DataFrame:
    """Scoring rows with the Beta posterior (alpha, beta) of their f_4 category, min count 1000."""
    model = _fit(filled_labelled(spark, base), keys=("f_4",))
    att = model.attach(filled_scoring(spark, base).select(P.id_col, "f_4"), "f_4")
    alpha, beta = posterior(F.col("_f_4_succ"), F.col("_f_4_trials"), F.lit(model.prior), P.min_count)
    return att.select(P.id_col, "f_4", alpha.alias("alpha"), beta.alias("beta"))


def beta_stats(spark: SparkSession, base: str) -> DataFrame:
    """The six posterior statistics per distinct f_4 of either table, without imputation."""
    model = _fit(filled_labelled(spark, base), keys=("f_4",))
    cats = (
        filled_labelled(spark, base).select("f_4")
        .unionByName(filled_scoring(spark, base).select("f_4"))
        .distinct()
    )
    att = model.attach(cats, "f_4")
    alpha, beta = posterior(F.col("_f_4_succ"), F.col("_f_4_trials"), F.lit(model.prior), P.min_count)
    return att.select("f_4", *[statistic(s, alpha, beta).alias(s) for s in STATISTICS])


def median_impute(spark: SparkSession, base: str) -> DataFrame:
    """f_13 skewness and kurtosis with min count 1; undefined values take the column median per input table."""
    lab = filled_labelled(spark, base)
    model = _fit(lab, keys=("f_13",), min_count=1)
    stats = ("skewness", "kurtosis")
    parts = []
    for name, df in (("labelled", lab), ("scoring", filled_scoring(spark, base))):
        enc = model.transform(df.select(P.id_col, "f_13"), stats=stats)
        parts.append(enc.select(P.id_col, F.lit(name).alias("source"), "f_13_skewness", "f_13_kurtosis"))
    return stack(*parts)


def beta_encode(spark: SparkSession, base: str) -> DataFrame:
    """All 24 encodings (six statistics of f_4, f_6, f_13, f_15) for every labelled and scoring row."""
    lab = filled_labelled(spark, base)
    model = _fit(lab)
    cols = [f"{k}_{s}" for k in P.beta_keys for s in STATISTICS]
    parts = []
    for name, df in (("labelled", lab), ("scoring", filled_scoring(spark, base))):
        enc = model.transform(df.select(P.id_col, *P.beta_keys))
        parts.append(enc.select(P.id_col, F.lit(name).alias("source"), *cols))
    return stack(*parts)


def beta_encode_train_only(spark: SparkSession, base: str) -> DataFrame:
    """Beta means of the four keys fitted on training days only, for every labelled and scoring row."""
    lab = filled_labelled(spark, base)
    fit_rows = lab.where(F.col(P.day_col) != P.validation_day)
    model = _fit(fit_rows)
    rows = stack(lab.select(P.id_col, P.day_col, *P.beta_keys), filled_scoring(spark, base).select(P.id_col, P.day_col, *P.beta_keys))
    enc = model.transform(rows, stats=("mean",), impute=False)
    return enc.select(
        P.id_col, split_label(P.day_col, P.validation_day, P.scoring_day).alias("split"),
        *[f"{k}_mean" for k in P.beta_keys],
    )


def engaged_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Engaged labelled rows plus all scoring rows with the f_4 Beta mean fitted on engaged rows."""
    eng = filter_engaged(filled_labelled(spark, base), P.labels)
    model = _fit(eng, keys=("f_4",))
    rows = stack(
        eng.select(P.id_col, P.day_col, P.install_col, "f_4"),
        filled_scoring(spark, base).select(P.id_col, P.day_col, "f_4"),
    )
    enc = model.transform(rows, stats=("mean",), impute=False)
    return enc.select(
        P.id_col, split_label(P.day_col, P.validation_day, P.scoring_day).alias("split"),
        F.col(P.install_col).cast("int").alias(P.install_col), "f_4_mean",
    )


__all__ = [
    "beta_encode",
    "beta_encode_train_only",
    "beta_posterior",
    "beta_stats",
    "beta_unseen",
    "engaged_dataset",
    "fit_beta_encoder",
    "median_impute",
    "scoring_install_rate",
    "target_counts",
    "target_prior",
]


def unseen_category_share(spark: SparkSession, base: str) -> DataFrame:
    """Per encoded key: scoring rows, rows whose category never occurs in labelled rows, and their share.

    Those rows get only the prior from the target encoder, so a rising share
    means the encodings carry less information on the scoring day.
    """
    lab = filled_labelled(spark, base)
    model = BetaTargetEncoder(P.beta_keys, P.install_col, P.min_count).fit(lab)
    sco = filled_scoring(spark, base).select(*P.beta_keys)
    flags = sco
    for key in P.beta_keys:
        flags = model.attach(flags, key).withColumn(f"_{key}_unseen", ~F.col(f"_{key}_seen"))
    pairs = F.explode(
        F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(f"_{k}_unseen").alias("unseen")) for k in P.beta_keys])
    )
    return (
        flags.select(pairs.alias("_p"))
        .select("_p.*")
        .groupBy("key_column")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("unseen").cast("long")).alias("unseen_rows"))
        .withColumn("unseen_share", F.col("unseen_rows") / F.col("rows"))
    )


def category_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per encoded key and category: labelled rows and install rate, scoring rows, both shares and their ratio.

    A category far more common on the scoring day than in the labelled days
    (a large ``share_ratio``, +inf when unseen) is scored with an encoding
    fitted on little data.  Both sides are one partially aggregated pass over
    their table; the comparison is a join of two per-category tables.
    """
    lab = target_counts_by_key(filled_labelled(spark, base), with_target=True)
    sco = target_counts_by_key(filled_scoring(spark, base), with_target=False)
    both = lab.join(sco, on=["key_column", "category"], how="full_outer").fillna(0, ["labelled_rows", "scoring_rows"])
    totals = both.groupBy("key_column").agg(
        F.sum("labelled_rows").alias("_lab_total"), F.sum("scoring_rows").alias("_sco_total")
    )
    # one row per encoded key: a bounded table, safe to broadcast
    shares = both.join(F.broadcast(totals), on="key_column").withColumns(
        {
            "labelled_share": div(F.col("labelled_rows"), F.col("_lab_total")),
            "scoring_share": div(F.col("scoring_rows"), F.col("_sco_total")),
        }
    )
    return shares.select(
        "key_column", "category", "labelled_rows", "install_rate", "scoring_rows", "labelled_share", "scoring_share",
        div(F.col("scoring_share"), F.col("labelled_share")).alias("share_ratio"),
    )


def target_counts_by_key(df: DataFrame, with_target: bool) -> DataFrame:
    """Rows (and install rate) per (key column, category) for every encoded key, in one pass."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).cast("long").alias("category")) for k in P.beta_keys])
    )
    y = [F.col(P.install_col).alias("_y")] if with_target else []
    grouped = df.select(pairs.alias("_kc"), *y).select("_kc.*", *(["_y"] if with_target else [])).groupBy(
        "key_column", "category"
    )
    if with_target:
        return grouped.agg(F.count(F.lit(1)).alias("labelled_rows"), (F.sum("_y") / F.count(F.lit(1))).alias("install_rate"))
    return grouped.agg(F.count(F.lit(1)).alias("scoring_rows"))
