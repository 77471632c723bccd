"""Crossed-key, prediction-file and quality jobs against their reference SQL on the sf0.01 tables."""

import pytest
from compare import assert_same_rows

from adfunnel.jobs import crosses, crosses_sql, predictions, predictions_sql, quality, quality_sql

CASES = [
    (crosses.cross_encode, crosses_sql.CROSS_ENCODE_SQL, None),
    (crosses.cross_encode_refit, crosses_sql.CROSS_ENCODE_REFIT_SQL, None),
    (crosses.fit_cross_dictionary, crosses_sql.FIT_CROSS_DICTIONARY_SQL, ["dictionary", "cross_key"]),
    (crosses.dictionary_coverage, crosses_sql.DICTIONARY_COVERAGE_SQL, ["dictionary", "split"]),
    (predictions.tsv_roundtrip, predictions_sql.TSV_ROUNDTRIP_SQL, None),
    (predictions.shard_scan, predictions_sql.SHARD_SCAN_SQL, None),
    (predictions.prediction_roundtrip, predictions_sql.PREDICTION_ROUNDTRIP_SQL, None),
    (predictions.stage_product, predictions_sql.STAGE_PRODUCT_SQL, ["RowId"]),
    (predictions.calibrate, predictions_sql.CALIBRATE_SQL, ["RowId"]),
    (predictions.merge_stage_predictions, predictions_sql.MERGE_STAGE_PREDICTIONS_SQL, ["RowId"]),
    (predictions.calibrated_submission, predictions_sql.CALIBRATED_SUBMISSION_SQL, ["RowId"]),
    (quality.daily_label_rates, quality_sql.DAILY_LABEL_RATES_SQL, ["f_1"]),
    (quality.shard_profile, quality_sql.SHARD_PROFILE_SQL, ["source_file"]),
    (quality.auc, quality_sql.AUC_SQL, None),
    (quality.log_loss, quality_sql.LOG_LOSS_SQL, None),
    (quality.calibration_weight_fit, quality_sql.CALIBRATION_WEIGHT_FIT_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, base, duck, job, sql, key):
    assert_same_rows(job(spark, base), duck, sql, key=key)


def test_tsv_roundtrip_keeps_exact_doubles(spark, base):
    back = predictions.tsv_roundtrip(spark, base)
    src = predictions.dataset(spark, base).labelled()
    from adfunnel.operators.rows import with_lists

    exp = with_lists(src, keep=("is_clicked", "is_installed", "source_file", "arrived_at"))
    assert back.exceptAll(exp).count() == 0
    assert exp.exceptAll(back).count() == 0


def test_auc_approx_close_to_exact(spark, base):
    exact = quality.auc(spark, base).collect()[0]
    approx = quality.auc_approx(spark, base).collect()[0]
    assert (approx["rows"], approx["positives"]) == (exact["rows"], exact["positives"])
    assert abs(approx["auc_approx"] - exact["auc"]) <= 0.005
