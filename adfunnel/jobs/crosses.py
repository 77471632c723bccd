"""Crossed-category dictionary jobs: encoding, refitting, fitting and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.config import PRESET
from adfunnel.jobs.common import dataset, filled_labelled, filled_scoring, stacked_filled
from adfunnel.operators.crosses import (
    add_cross_keys,
    dictionary_entries,
    encode_cross,
    fit_dictionaries,
    fit_dictionary,
)
from adfunnel.operators.rows import add_day_cycle, split_label
from adfunnel.session import work_dir

P = PRESET
_KEY_INPUTS = (P.id_col, P.day_col, "f_4", "f_6", "f_11")


def with_keys(df: DataFrame) -> DataFrame:
    """Append the day-of-week column and the text key of every preset cross."""
    return add_cross_keys(add_day_cycle(df, P.day_col, P.cycle_col, P.cycle_period), P.crosses)


def encode_all(df: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Append each preset cross's code (-1 when its dictionary lacks the key)."""
    out = with_keys(df)
    for name in P.crosses:
        out = encode_cross(out, f"{name}_key", dictionary_entries(dictionaries, name), name)
    return out


def cross_encode(spark: SparkSession, base: str) -> DataFrame:
    """Both crossed codes of every impression from the delivered dictionaries."""
    rows = stacked_filled(spark, base).select(*_KEY_INPUTS)
    out = encode_all(rows, dataset(spark, base).cross_codes())
    return out.select(P.id_col, *P.crosses)


def cross_encode_refit(spark: SparkSession, base: str) -> DataFrame:
    """Fit the f_4 x f_6 dictionary on labelled rows and encode the scoring rows with it."""
    lab = with_keys(filled_labelled(spark, base).select(*_KEY_INPUTS))
    entries = fit_dictionary(lab.select(F.col("f_4_6_key").alias("cross_key")))
    sco = with_keys(filled_scoring(spark, base).select(*_KEY_INPUTS))
    return encode_cross(sco, "f_4_6_key", entries, "f_4_6").select(P.id_col, "f_4_6_key", "f_4_6")


def fit_cross_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Fit both crossed-key dictionaries from labelled rows, write them as a table and read it back."""
    lab = with_keys(filled_labelled(spark, base).select(*_KEY_INPUTS))
    table = fit_dictionaries(lab, {name: f"{name}_key" for name in P.crosses})
    path = work_dir(spark, "cross_dictionaries")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def dictionary_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Rows and misses of each delivered dictionary per split (train, validation, scoring)."""
    rows = stacked_filled(spark, base).select(*_KEY_INPUTS)
    enc = encode_all(rows, dataset(spark, base).cross_codes())
    pairs = F.explode(
        F.array(*[F.struct(F.lit(n).alias("dictionary"), (F.col(n) == -1).alias("miss")) for n in P.crosses])
    )
    flat = enc.select(split_label(P.day_col, P.validation_day, P.scoring_day).alias("split"), pairs.alias("_p"))
    return (
        flat.select("split", "_p.*")
        .groupBy("dictionary", "split")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("miss").cast("long")).alias("misses"))
        .withColumn("miss_share", F.col("misses") / F.col("rows"))
    )
