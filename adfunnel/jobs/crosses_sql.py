"""Reference SQL (DuckDB) stating the results of the crossed-key dictionary jobs."""

from __future__ import annotations

from adfunnel.jobs.sqlparts import FILLED_LABELLED, FILLED_SCORING, split_sql

_KEYS = """
SELECT f_0, f_1, f_4::VARCHAR || '@' || f_6::VARCHAR AS k46,
       (((f_1 % 7) + 7) % 7)::VARCHAR || '@' || f_11::VARCHAR AS kdm
"""
_STACKED_KEYS = f"""
keyed AS ({_KEYS} FROM ({FILLED_LABELLED}) UNION ALL {_KEYS} FROM ({FILLED_SCORING})),
d46 AS (SELECT cross_key, code FROM cross_codes WHERE dictionary = 'f_4_6'),
ddm AS (SELECT cross_key, code FROM cross_codes WHERE dictionary = 'date_mod_f_11')
"""

CROSS_ENCODE_SQL = f"""
WITH {_STACKED_KEYS}
SELECT keyed.f_0, coalesce(d46.code, -1) AS f_4_6, coalesce(ddm.code, -1) AS date_mod_f_11
FROM keyed LEFT JOIN d46 ON keyed.k46 = d46.cross_key LEFT JOIN ddm ON keyed.kdm = ddm.cross_key
"""

CROSS_ENCODE_REFIT_SQL = f"""
WITH lab AS ({_KEYS} FROM ({FILLED_LABELLED})), sco AS ({_KEYS} FROM ({FILLED_SCORING})),
dict AS (SELECT k46, (row_number() OVER (ORDER BY k46 COLLATE C) - 1)::BIGINT AS code FROM (SELECT DISTINCT k46 FROM lab))
SELECT sco.f_0, sco.k46 AS f_4_6_key, coalesce(dict.code, -1) AS f_4_6 FROM sco LEFT JOIN dict USING (k46)
"""

FIT_CROSS_DICTIONARY_SQL = f"""
WITH lab AS ({_KEYS} FROM ({FILLED_LABELLED})),
k AS (SELECT DISTINCT 'f_4_6' AS dictionary, k46 AS cross_key FROM lab
      UNION SELECT DISTINCT 'date_mod_f_11', kdm FROM lab)
SELECT dictionary, cross_key,
       (row_number() OVER (PARTITION BY dictionary ORDER BY cross_key COLLATE C) - 1)::BIGINT AS code
FROM k
"""

DICTIONARY_COVERAGE_SQL = f"""
WITH {_STACKED_KEYS},
flags AS (
  SELECT {split_sql('keyed.f_1')} AS split, d46.code IS NULL AS miss46, ddm.code IS NULL AS missdm
  FROM keyed LEFT JOIN d46 ON keyed.k46 = d46.cross_key LEFT JOIN ddm ON keyed.kdm = ddm.cross_key),
u AS (SELECT 'f_4_6' AS dictionary, split, miss46 AS miss FROM flags
      UNION ALL SELECT 'date_mod_f_11', split, missdm FROM flags)
SELECT dictionary, split, count(*)::BIGINT AS rows, sum(miss::INTEGER)::BIGINT AS misses,
       sum(miss::INTEGER)::DOUBLE / count(*) AS miss_share
FROM u GROUP BY dictionary, split
"""
