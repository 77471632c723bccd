"""Validated ingestion of impression deliveries into tables.

Rows are checked against named rules; a row breaking a rule goes to a
quarantine table together with the first rule it broke and is not written.
Valid rows equal in every column are written once.  Each run writes a new
version of the table (``run=<time>_<id>`` under the table folder), then records
it in the table's small ``_runs`` log; readers take the latest logged run, so a
rerun replaces the table without deleting anything and a reader never sees a
half-written version.

Deduplication and the day-partitioned write share one range shuffle on
(day, id): copies of a row share those values and meet in one task, and each
task then writes files for a narrow range of days rather than for all of them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.config import PRESET, Preset
from adfunnel.session import join_path


@dataclass(frozen=True)
class Rule:
    name: str
    valid: Column


def labelled_rules(preset: Preset = PRESET) -> list[Rule]:
    """Rules for labelled deliveries: an id, a labelled day, and 0/1 labels."""
    day = F.col(preset.day_col)
    rules = [
        Rule("missing_id", F.col(preset.id_col).isNotNull()),
        Rule("missing_day", day.isNotNull()),
        Rule("day_out_of_range", day.between(preset.first_labelled_day, preset.validation_day)),
    ]
    for label in preset.labels:
        rules.append(Rule(f"bad_{label}", F.col(label).isNotNull() & F.col(label).isin(0, 1)))
    return rules


def scoring_rules(preset: Preset = PRESET) -> list[Rule]:
    """Rules for the scoring delivery: an id and the scoring day."""
    return [
        Rule("missing_id", F.col(preset.id_col).isNotNull()),
        Rule("not_scoring_day", F.col(preset.day_col).isNotNull() & (F.col(preset.day_col) == preset.scoring_day)),
    ]


def broken_rule(rules: Sequence[Rule]) -> Column:
    """Name of the first rule a row breaks, or NULL for a valid row (NULL checks count as broken)."""
    expr = F.lit(None).cast("string")
    for rule in reversed(rules):
        expr = F.when(~F.coalesce(rule.valid, F.lit(False)), F.lit(rule.name)).otherwise(expr)
    return expr


def split_valid(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``rule`` column)."""
    tagged = df.withColumn("_rule", broken_rule(rules))
    valid = tagged.where(F.col("_rule").isNull()).drop("_rule")
    bad = tagged.where(F.col("_rule").isNotNull()).withColumnRenamed("_rule", "rule")
    return valid, bad


def dedupe_for_write(df: DataFrame, cluster: Sequence[str]) -> DataFrame:
    """One row for each value of ``cluster``, range-partitioned on it; rows that agree in it are copies."""
    return df.repartitionByRange(*cluster).dropDuplicates([*cluster])


def new_version() -> str:
    """A run folder name that sorts after every earlier one."""
    seconds, fraction = divmod(time.time_ns(), 10**9)  # one reading of the clock, so both parts belong together
    return f"run={time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}_{fraction:09d}_{uuid.uuid4().hex[:8]}"


RUNS_LOG = "_runs"


def log_run(spark: SparkSession, path: str, version: str) -> None:
    """Record a finished run in the table's small log of runs (appended, never rewritten)."""
    spark.createDataFrame([(version,)], "run string").write.mode("append").parquet(join_path(path, RUNS_LOG))


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The latest finished run written under ``path`` by :func:`ingest`, with ``schema``.

    The run comes from the small log of runs, so only that run's files are
    listed and read, however many earlier runs the folder holds.
    """
    last = spark.read.parquet(join_path(path, RUNS_LOG)).agg(F.max("run")).collect()[0][0]
    return spark.read.schema(schema).parquet(join_path(path, last)).select(*schema.fieldNames())


def ingest(
    df: DataFrame,
    rules: Sequence[Rule],
    table_path: str,
    quarantine_path: str,
    partition_by: Sequence[str] = (),
    cluster: Sequence[str] = ("f_0",),
) -> tuple[DataFrame, DataFrame]:
    """Validate, quarantine, deduplicate and write ``df`` as a new run; return (table, quarantine) read back."""
    version = new_version()
    spark = df.sparkSession
    valid, bad = split_valid(df, rules)
    bad.write.parquet(join_path(quarantine_path, version))
    log_run(spark, quarantine_path, version)
    writer = dedupe_for_write(valid, cluster).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(join_path(table_path, version))
    log_run(spark, table_path, version)
    bad_schema = T.StructType([*df.schema.fields, T.StructField("rule", T.StringType())])
    return read_latest(spark, table_path, df.schema), read_latest(spark, quarantine_path, bad_schema)
