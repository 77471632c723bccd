"""Every job with reference SQL, on the small tables with NULLs, repeated rows and repeated keys."""

import os

import duckdb
import pytest
from compare import assert_same_rows

from adfunnel.jobs import (
    crosses,
    crosses_sql,
    encoding,
    encoding_sql,
    groups,
    groups_sql,
    ingestion,
    ingestion_sql,
    predictions,
    predictions_sql,
    quality,
    quality_sql,
    rows,
    rows_sql,
)

TABLES = ("impressions", "score_impressions", "cross_codes", "stage_scores")

CASES = [
    (encoding.scoring_install_rate, encoding_sql.SCORING_INSTALL_RATE_SQL),
    (encoding.target_prior, encoding_sql.TARGET_PRIOR_SQL),
    (encoding.target_counts, encoding_sql.TARGET_COUNTS_SQL),
    (encoding.fit_beta_encoder, encoding_sql.FIT_BETA_ENCODER_SQL),
    (encoding.beta_unseen, encoding_sql.BETA_UNSEEN_SQL),
    (encoding.beta_posterior, encoding_sql.BETA_POSTERIOR_SQL),
    (encoding.beta_stats, encoding_sql.BETA_STATS_SQL),
    (encoding.median_impute, encoding_sql.MEDIAN_IMPUTE_SQL),
    (encoding.beta_encode, encoding_sql.BETA_ENCODE_SQL),
    (encoding.beta_encode_train_only, encoding_sql.BETA_ENCODE_TRAIN_ONLY_SQL),
    (encoding.engaged_dataset, encoding_sql.ENGAGED_DATASET_SQL),
    (encoding.unseen_category_share, encoding_sql.UNSEEN_CATEGORY_SHARE_SQL),
    (encoding.category_drift, encoding_sql.CATEGORY_DRIFT_SQL),
    (rows.zero_fill, rows_sql.ZERO_FILL_SQL),
    (rows.quantize, rows_sql.QUANTIZE_SQL),
    (rows.day_cycle, rows_sql.DAY_CYCLE_SQL),
    (rows.cross_key, rows_sql.CROSS_KEY_SQL),
    (rows.temporal_split, rows_sql.TEMPORAL_SPLIT_SQL),
    (rows.engaged_label, rows_sql.ENGAGED_LABEL_SQL),
    (rows.engaged_filter, rows_sql.ENGAGED_FILTER_SQL),
    (rows.feature_selection, rows_sql.FEATURE_SELECTION_SQL),
    (rows.stack_splits, rows_sql.STACK_SPLITS_SQL),
    (groups.group_stats, groups_sql.GROUP_STATS_SQL),
    (groups.group_relative, groups_sql.GROUP_RELATIVE_SQL),
    (groups.group_shape, groups_sql.GROUP_SHAPE_SQL),
    (groups.group_features_by_shard, groups_sql.GROUP_FEATURES_BY_SHARD_SQL),
    (groups.group_features_global, groups_sql.GROUP_FEATURES_GLOBAL_SQL),
    (groups.group_features_engaged, groups_sql.GROUP_FEATURES_ENGAGED_SQL),
    (crosses.cross_encode, crosses_sql.CROSS_ENCODE_SQL),
    (crosses.cross_encode_refit, crosses_sql.CROSS_ENCODE_REFIT_SQL),
    (crosses.fit_cross_dictionary, crosses_sql.FIT_CROSS_DICTIONARY_SQL),
    (crosses.dictionary_coverage, crosses_sql.DICTIONARY_COVERAGE_SQL),
    (predictions.tsv_roundtrip, predictions_sql.TSV_ROUNDTRIP_SQL),
    (predictions.prediction_roundtrip, predictions_sql.PREDICTION_ROUNDTRIP_SQL),
    (predictions.stage_product, predictions_sql.STAGE_PRODUCT_SQL),
    (predictions.calibrate, predictions_sql.CALIBRATE_SQL),
    (predictions.merge_stage_predictions, predictions_sql.MERGE_STAGE_PREDICTIONS_SQL),
    (predictions.calibrated_submission, predictions_sql.CALIBRATED_SUBMISSION_SQL),
    (quality.daily_label_rates, quality_sql.DAILY_LABEL_RATES_SQL),
    (quality.shard_profile, quality_sql.SHARD_PROFILE_SQL),
    (quality.auc, quality_sql.AUC_SQL),
    (quality.log_loss, quality_sql.LOG_LOSS_SQL),
    (quality.calibration_weight_fit, quality_sql.CALIBRATION_WEIGHT_FIT_SQL),
    (ingestion.ingest_impressions, ingestion_sql.INGEST_IMPRESSIONS_SQL),
    (ingestion.ingest_scoring_impressions, ingestion_sql.INGEST_SCORING_IMPRESSIONS_SQL),
]


@pytest.fixture(scope="module")
def odd_base(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_base):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(odd_base, t + '.parquet')}')")
    yield con
    con.close()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, odd_base, odd_duck, job, sql):
    assert_same_rows(job(spark, odd_base), odd_duck, sql)
