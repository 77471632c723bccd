"""Batch ingestion jobs: validated, deduplicated tables from the impression deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.config import PRESET
from adfunnel.jobs.common import dataset
from adfunnel.operators.rows import with_lists
from adfunnel.session import join_path, work_dir
from adfunnel.sources.ingest import ingest, labelled_rules, scoring_rules

P = PRESET


def ingest_labelled(df: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Validate labelled rows, quarantine the invalid ones and write a day-partitioned table under ``root``."""
    return ingest(
        df,
        labelled_rules(P),
        join_path(root, "impressions"),
        join_path(root, "quarantine"),
        partition_by=[P.day_col],
        cluster=[P.day_col, P.id_col],
    )


def ingest_scoring(df: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Validate scoring rows, quarantine the invalid ones and write the scoring table under ``root``."""
    return ingest(
        df,
        scoring_rules(P),
        join_path(root, "score_impressions"),
        join_path(root, "quarantine"),
        cluster=[P.id_col],
    )


def ingest_impressions(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the labelled deliveries (explicit schema, validation, dedupe, day partitions) and read the table back."""
    table, _ = ingest_labelled(dataset(spark, base).labelled(), work_dir(spark, "ingest_impressions"))
    return with_lists(table, P, keep=(*P.labels, P.shard_col, P.arrival_col))


def ingest_scoring_impressions(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the scoring delivery (explicit schema, validation, dedupe) and read the table back."""
    table, _ = ingest_scoring(dataset(spark, base).scoring(), work_dir(spark, "ingest_scoring"))
    return with_lists(table, P, keep=(P.shard_col, P.arrival_col))
