"""Batch ingestion: reference SQL, quarantine, and reruns that replace rather than append."""

import os
import tempfile

from compare import assert_same_rows
from pyspark.sql import functions as F

from adfunnel.jobs import ingestion, ingestion_sql
from adfunnel.sources.schemas import impressions_schema


def test_ingest_impressions_matches_sql(spark, base, duck):
    assert_same_rows(ingestion.ingest_impressions(spark, base), duck, ingestion_sql.INGEST_IMPRESSIONS_SQL, key=["f_0"])


def test_ingest_scoring_matches_sql(spark, base, duck):
    assert_same_rows(
        ingestion.ingest_scoring_impressions(spark, base), duck, ingestion_sql.INGEST_SCORING_IMPRESSIONS_SQL, key=["f_0"]
    )


def _odd_rows(spark):
    schema = impressions_schema()
    names = schema.fieldNames()
    base = {n: None for n in names}
    good = {**base, "f_0": 1, "f_1": 50, "is_clicked": 0, "is_installed": 1, "source_file": "a", "f_2": 7}
    rows = [
        good,
        dict(good),  # an exact copy: written once
        {**good, "f_0": None},
        {**good, "f_0": 2, "f_1": 67},
        {**good, "f_0": 3, "is_installed": 2},
        {**good, "f_0": 4, "f_1": None},
        {**good, "f_0": 5, "f_1": 45, "f_54": float("nan"), "f_55": -0.0},
    ]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


def test_quarantine_and_rerun(spark):
    root = tempfile.mkdtemp(prefix="ingest-test-")
    df = _odd_rows(spark)
    table, bad = ingestion.ingest_labelled(df, root)
    assert sorted(r.f_0 for r in table.collect()) == [1, 5]
    rules = {r.f_0: r.rule for r in bad.collect()}
    assert rules == {None: "missing_id", 2: "day_out_of_range", 3: "bad_is_installed", 4: "missing_day"}
    runs = os.listdir(os.path.join(root, "impressions"))
    assert any(os.path.isdir(os.path.join(root, "impressions", r, "f_1=50")) for r in runs)
    table2, _ = ingestion.ingest_labelled(df, root)
    assert table2.count() == 2
    assert [str(r.f_55) for r in table2.where(F.isnan("f_54")).collect()] == ["-0.0"]
