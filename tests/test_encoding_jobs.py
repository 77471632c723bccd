"""Target-encoding jobs against their reference SQL on the sf0.01 tables."""

import pytest
from compare import assert_same_rows

from adfunnel.jobs import encoding, encoding_sql

CASES = [
    ("scoring_install_rate", encoding_sql.SCORING_INSTALL_RATE_SQL, ["RowId"]),
    ("target_prior", encoding_sql.TARGET_PRIOR_SQL, None),
    ("target_counts", encoding_sql.TARGET_COUNTS_SQL, ["f_4"]),
    ("fit_beta_encoder", encoding_sql.FIT_BETA_ENCODER_SQL, ["key_column", "category"]),
    ("beta_unseen", encoding_sql.BETA_UNSEEN_SQL, None),
    ("beta_posterior", encoding_sql.BETA_POSTERIOR_SQL, None),
    ("beta_stats", encoding_sql.BETA_STATS_SQL, ["f_4"]),
    ("median_impute", encoding_sql.MEDIAN_IMPUTE_SQL, None),
    ("beta_encode", encoding_sql.BETA_ENCODE_SQL, None),
    ("beta_encode_train_only", encoding_sql.BETA_ENCODE_TRAIN_ONLY_SQL, None),
    ("engaged_dataset", encoding_sql.ENGAGED_DATASET_SQL, None),
    ("unseen_category_share", encoding_sql.UNSEEN_CATEGORY_SHARE_SQL, ["key_column"]),
    ("category_drift", encoding_sql.CATEGORY_DRIFT_SQL, ["key_column", "category"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, base, duck, name, sql, key):
    df = getattr(encoding, name)(spark, base)
    assert_same_rows(df, duck, sql, key=key)
