"""Plan checks: the table jobs stay JVM-side and never pair rows by a cross product."""

import contextlib
import io

import pytest

from adfunnel.jobs import crosses, encoding, groups, predictions, quality, rows

JOBS = [
    encoding.scoring_install_rate,
    encoding.beta_encode,
    encoding.median_impute,
    rows.zero_fill,
    rows.feature_selection,
    groups.group_features_global,
    groups.group_features_by_shard,
    groups.group_median_approx,
    crosses.cross_encode,
    crosses.dictionary_coverage,
    predictions.stage_product,
    predictions.calibrated_submission,
    quality.daily_label_rates,
    quality.shard_profile,
    quality.auc,
    quality.log_loss,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_or_cross_product(spark, small_base, job):
    plan = _plan(job(spark, small_base))
    assert not [f for f in FORBIDDEN if f in plan]


def test_scans_read_only_needed_columns(spark, small_base):
    plan = _plan(encoding.target_counts(spark, small_base))
    assert "ReadSchema: struct<f_4:bigint,is_installed:int>" in plan


def test_engaged_filter_is_pushed_down(spark, small_base):
    plan = _plan(rows.engaged_filter(spark, small_base))
    assert "PushedFilters: [Or(EqualTo(is_clicked,1),EqualTo(is_installed,1))]" in plan
