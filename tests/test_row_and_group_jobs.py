"""Row-level and group-feature jobs against their reference SQL on the sf0.01 tables."""

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from adfunnel.jobs import groups, groups_sql, rows, rows_sql

CASES = [
    (rows.zero_fill, rows_sql.ZERO_FILL_SQL, None),
    (rows.quantize, rows_sql.QUANTIZE_SQL, None),
    (rows.day_cycle, rows_sql.DAY_CYCLE_SQL, None),
    (rows.cross_key, rows_sql.CROSS_KEY_SQL, None),
    (rows.temporal_split, rows_sql.TEMPORAL_SPLIT_SQL, None),
    (rows.engaged_label, rows_sql.ENGAGED_LABEL_SQL, None),
    (rows.engaged_filter, rows_sql.ENGAGED_FILTER_SQL, None),
    (rows.feature_selection, rows_sql.FEATURE_SELECTION_SQL, None),
    (rows.stack_splits, rows_sql.STACK_SPLITS_SQL, None),
    (groups.group_stats, groups_sql.GROUP_STATS_SQL, ["f_4"]),
    (groups.group_relative, groups_sql.GROUP_RELATIVE_SQL, None),
    (groups.group_shape, groups_sql.GROUP_SHAPE_SQL, ["f_4"]),
    (groups.group_features_by_shard, groups_sql.GROUP_FEATURES_BY_SHARD_SQL, None),
    (groups.group_features_global, groups_sql.GROUP_FEATURES_GLOBAL_SQL, None),
    (groups.group_features_engaged, groups_sql.GROUP_FEATURES_ENGAGED_SQL, ["f_4"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, base, duck, job, sql, key):
    assert_same_rows(job(spark, base), duck, sql, key=key)


def test_group_median_approx_rank_error(spark, base, duck):
    got = {r["f_6"]: (r["rows"], r["f_6_f_68_median_approx"]) for r in groups.group_median_approx(spark, base).collect()}
    pop = duck.execute(
        "SELECT coalesce(f_6, 0) AS f_6, CASE WHEN f_68 IS NULL OR isnan(f_68) THEN 0.0 ELSE f_68 END AS v "
        "FROM (SELECT f_6, f_68 FROM impressions UNION ALL SELECT f_6, f_68 FROM score_impressions)"
    ).fetchdf()
    for key, g in pop.groupby("f_6"):
        n, v = got[int(key)]
        assert n == len(g)
        assert (g.v < v).sum() <= 0.51 * n
        assert (g.v > v).sum() <= 0.51 * n


def test_group_statistics_do_not_depend_on_partitioning(spark, base):
    a = groups.group_stats(spark, base)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = groups.group_stats(spark, base)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_feature_selection_rejects_unknown_exclusion(spark, base):
    from adfunnel.operators.rows import feature_columns

    df = spark.range(2).withColumn("label", F.lit(1))
    with pytest.raises(ValueError):
        feature_columns(df, "label", ["no_such_column"])
