"""Reference SQL (DuckDB) stating the results of the row-level jobs."""

from __future__ import annotations

from adfunnel.config import PRESET
from adfunnel.jobs.sqlparts import FILLED_LABELLED, FILLED_SCORING, quantized_sql, split_sql

P = PRESET
_CODES = "[" + ", ".join(P.category_cols) + "]"
_NUMBERS = "[" + ", ".join((*P.flag_cols, *P.measure_cols)) + "]"
_STACKED_FILLED = (
    f"SELECT * EXCLUDE (is_clicked, is_installed) FROM ({FILLED_LABELLED}) UNION ALL BY NAME {FILLED_SCORING}"
)

ZERO_FILL_SQL = f"""
SELECT f_0, f_1, {_CODES} AS codes, {_NUMBERS} AS numbers, is_clicked, is_installed FROM ({FILLED_LABELLED})
"""

QUANTIZE_SQL = f"""
SELECT f_0, {', '.join(f'{quantized_sql(c, s)} AS {c}' for c, s in P.steps.items())} FROM ({_STACKED_FILLED})
"""

DAY_CYCLE_SQL = f"""
SELECT f_0, f_1, (((f_1 % 7) + 7) % 7)::INTEGER AS date_mod FROM ({_STACKED_FILLED})
"""

CROSS_KEY_SQL = f"""
SELECT f_0, f_4::VARCHAR || '@' || f_6::VARCHAR AS f_4_6_key,
       (((f_1 % 7) + 7) % 7)::VARCHAR || '@' || f_11::VARCHAR AS date_mod_f_11_key
FROM ({_STACKED_FILLED})
"""

TEMPORAL_SPLIT_SQL = f"""
SELECT f_0, coalesce(f_1, 0) AS f_1, {split_sql('coalesce(f_1, 0)')} AS split
FROM (SELECT f_0, f_1 FROM impressions UNION ALL SELECT f_0, f_1 FROM score_impressions)
"""

ENGAGED_LABEL_SQL = """
SELECT f_0, coalesce(is_clicked, 0) AS is_clicked, coalesce(is_installed, 0) AS is_installed,
       CASE WHEN coalesce(is_clicked, 0) + coalesce(is_installed, 0) > 0 THEN 1 ELSE 0 END AS engaged
FROM impressions
"""

ENGAGED_FILTER_SQL = """
SELECT f_0, f_1, is_clicked, is_installed FROM impressions
WHERE coalesce(is_clicked, 0) = 1 OR coalesce(is_installed, 0) = 1
"""

_KEPT_CODES = [c for c in P.category_cols if c not in P.excluded]
_KEPT_NUMBERS = [c for c in (*P.flag_cols, *P.measure_cols) if c not in P.excluded]

FEATURE_SELECTION_SQL = f"""
SELECT f_0, f_1, [{', '.join(_KEPT_CODES)}] AS codes, [{', '.join(_KEPT_NUMBERS)}] AS numbers,
       is_installed AS label
FROM impressions
"""

STACK_SPLITS_SQL = f"""
SELECT f_0, f_1, {_CODES} AS codes, {_NUMBERS} AS numbers, is_clicked, is_installed, source_file, arrived_at
FROM impressions
UNION ALL
SELECT f_0, f_1, {_CODES}, {_NUMBERS}, NULL::INTEGER, NULL::INTEGER, source_file, arrived_at
FROM score_impressions
"""
