"""Reference SQL (DuckDB) stating the results of the batch ingestion jobs."""

from __future__ import annotations

from adfunnel.config import PRESET

P = PRESET
_CODES = "[" + ", ".join(P.category_cols) + "]"
_NUMBERS = "[" + ", ".join((*P.flag_cols, *P.measure_cols)) + "]"

INGEST_IMPRESSIONS_SQL = f"""
SELECT f_0, f_1, {_CODES} AS codes, {_NUMBERS} AS numbers, is_clicked, is_installed, source_file, arrived_at
FROM (SELECT DISTINCT * FROM impressions
      WHERE f_0 IS NOT NULL AND f_1 BETWEEN {P.first_labelled_day} AND {P.validation_day}
        AND is_clicked IN (0, 1) AND is_installed IN (0, 1))
"""

INGEST_SCORING_IMPRESSIONS_SQL = f"""
SELECT f_0, f_1, {_CODES} AS codes, {_NUMBERS} AS numbers, source_file, arrived_at
FROM (SELECT DISTINCT * FROM score_impressions WHERE f_0 IS NOT NULL AND f_1 = {P.scoring_day})
"""
