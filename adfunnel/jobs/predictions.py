"""Prediction-file jobs: text round trips, stage products, calibration and the submission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.config import PRESET
from adfunnel.jobs.common import dataset
from adfunnel.operators.funnel import as_predictions, calibrated, stage_product as pair_stages, unpaired_ids
from adfunnel.operators.rows import with_lists
from adfunnel.session import join_path, work_dir
from adfunnel.sources.schemas import impressions_schema
from adfunnel.sources.tsv import read_deliveries, read_predictions, read_tsv, write_deliveries, write_predictions, write_tsv

P = PRESET


def _stage(spark: SparkSession, base: str, stage: int) -> DataFrame:
    scores = dataset(spark, base).stage_scores()
    return scores.where(F.col("stage") == stage).select("RowId", "is_clicked", "is_installed")


def tsv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write labelled impressions as tab-separated text with a header and read them back with the schema."""
    df = dataset(spark, base).labelled()
    path = work_dir(spark, "impressions_tsv")
    write_tsv(df, path)
    back = read_tsv(spark, path, impressions_schema(P, labelled=True))
    return with_lists(back, P, keep=(*P.labels, P.shard_col, P.arrival_col))


def shard_scan(spark: SparkSession, base: str) -> DataFrame:
    """Lay labelled impressions out as a folder of delivery files and read it as one table that keeps each row's file."""
    path = work_dir(spark, "deliveries")
    write_deliveries(dataset(spark, base).labelled(), path, P.shard_col)
    back = read_deliveries(spark, path, impressions_schema(P, labelled=True), P.shard_col)
    return with_lists(back, P, keep=(*P.labels, P.shard_col, P.arrival_col))


def prediction_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write stage-2 predictions in the submission format and read them back."""
    shaped = as_predictions(_stage(spark, base, 2), "RowId", "is_installed")
    path = work_dir(spark, "predictions")
    write_predictions(shaped, path)
    return read_predictions(spark, path)


def stage_product(spark: SparkSession, base: str) -> DataFrame:
    """Stage-1 and stage-2 scores paired by RowId, and their product."""
    return pair_stages(_stage(spark, base, 1), _stage(spark, base, 2))


def calibrate(spark: SparkSession, base: str) -> DataFrame:
    """Stage-1 scores, one per RowId, with their odds multiplied by w = 0.958."""
    first = _stage(spark, base, 1).dropDuplicates(["RowId"])
    return calibrated(first, P.calibration_w).select("RowId", "is_installed")


def merge_stage_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Write both stage files, read them back, multiply per RowId, report unpaired ids and write the result."""
    root = work_dir(spark, "merge_stages")
    paths = {s: join_path(root, f"stage{s}") for s in (1, 2)}
    for s, path in paths.items():
        write_predictions(_stage(spark, base, s), path)
    first, second = (read_predictions(spark, paths[s]) for s in (1, 2))
    unpaired_ids(first, second).write.parquet(join_path(root, "unpaired"))
    merged = as_predictions(pair_stages(first, second), "RowId", "product")
    out = join_path(root, "merged")
    write_predictions(merged, out)
    return read_predictions(spark, out)


def calibrated_submission(spark: SparkSession, base: str) -> DataFrame:
    """Calibrated stage product for every scoring impression scored by both stages, written as the submission."""
    root = work_dir(spark, "submission")
    ids = dataset(spark, base).scoring().select(F.col(P.id_col).alias("RowId")).distinct()
    product = pair_stages(_stage(spark, base, 1), _stage(spark, base, 2))
    scored = ids.join(product, on="RowId", how="left")
    scored.where(F.col("product").isNull()).select("RowId").write.parquet(
        join_path(root, "unscored_ids")
    )
    sub = calibrated(as_predictions(scored.where(F.col("product").isNotNull()), "RowId", "product"), P.calibration_w)
    out = join_path(root, "submission")
    write_predictions(sub, out)
    return read_predictions(spark, out)
