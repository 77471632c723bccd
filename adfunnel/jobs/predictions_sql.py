"""Reference SQL (DuckDB) stating the results of the prediction-file jobs."""

from __future__ import annotations

from adfunnel.config import PRESET

P = PRESET
_CODES = "[" + ", ".join(P.category_cols) + "]"
_NUMBERS = "[" + ", ".join((*P.flag_cols, *P.measure_cols)) + "]"


def _calibrated(y: str, w: str = repr(P.calibration_w)) -> str:
    return f"(CASE WHEN {y} = 0 THEN 0.0 ELSE {y} / ({y} + (1.0 - {y}) / {w}) END)"


_STAGES = """
s1 AS (SELECT DISTINCT RowId, is_installed AS p1 FROM stage_scores WHERE stage = 1),
s2 AS (SELECT DISTINCT RowId, is_installed AS p2 FROM stage_scores WHERE stage = 2)
"""

TSV_ROUNDTRIP_SQL = f"""
SELECT f_0, f_1, {_CODES} AS codes, {_NUMBERS} AS numbers, is_clicked, is_installed, source_file, arrived_at
FROM impressions
"""

# the same rows, whichever way they are laid out in files
SHARD_SCAN_SQL = TSV_ROUNDTRIP_SQL

PREDICTION_ROUNDTRIP_SQL = """
SELECT RowId, 0::INTEGER AS is_clicked, is_installed FROM stage_scores WHERE stage = 2
"""

STAGE_PRODUCT_SQL = f"""
WITH {_STAGES}
SELECT RowId, p1, p2, p1 * p2 AS product FROM s1 JOIN s2 USING (RowId)
"""

CALIBRATE_SQL = f"""
WITH {_STAGES}
SELECT RowId, {_calibrated('p1')} AS is_installed FROM s1
"""

MERGE_STAGE_PREDICTIONS_SQL = f"""
WITH {_STAGES}
SELECT RowId, 0::INTEGER AS is_clicked, p1 * p2 AS is_installed FROM s1 JOIN s2 USING (RowId)
"""

CALIBRATED_SUBMISSION_SQL = f"""
WITH {_STAGES}, ids AS (SELECT DISTINCT f_0 AS RowId FROM score_impressions)
SELECT RowId, 0::INTEGER AS is_clicked, {_calibrated('p1 * p2')} AS is_installed
FROM ids JOIN s1 USING (RowId) JOIN s2 USING (RowId)
"""
