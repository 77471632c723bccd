"""Reference SQL (DuckDB) stating the results of the tuning jobs."""

from __future__ import annotations

from adfunnel.config import PRESET
from adfunnel.jobs.sqlparts import FILLED_LABELLED

P = PRESET
_CLIPPED = "least(greatest({}, 1e-15), 1 - 1e-15)"
_LOSS = "-avg(CASE WHEN y = 1 THEN ln(q) ELSE ln(1 - q) END)"


def _rate(min_count: str) -> str:
    return _CLIPPED.format(f"(p * greatest({min_count} - nn, 0) + n) / greatest(nn, {min_count})")


MIN_COUNT_SEARCH_SQL = f"""
WITH lab AS ({FILLED_LABELLED}),
long AS ({" UNION ALL ".join(f"SELECT '{k}' AS key_column, {k} AS category, f_1, is_installed AS y FROM lab" for k in P.beta_keys)}),
days AS (SELECT DISTINCT f_1 FROM lab),
priors AS (SELECT d.f_1, avg(l.is_installed) AS p FROM days d JOIN lab l ON l.f_1 < d.f_1 GROUP BY d.f_1),
past AS (SELECT c.key_column, c.category, c.f_1, sum(l.y) AS n, count(*) AS nn
         FROM (SELECT DISTINCT key_column, category, f_1 FROM long) c
         JOIN long l ON l.key_column = c.key_column AND l.category = c.category AND l.f_1 < c.f_1 GROUP BY ALL),
known AS (SELECT l.key_column, m.min_count, l.y, p, coalesce(n, p) AS n, coalesce(nn, 1) AS nn
          FROM long l JOIN priors USING (f_1) LEFT JOIN past USING (key_column, category, f_1),
               (SELECT unnest([1, 10, 100, 1000, 10000])::INTEGER AS min_count) m),
losses AS (SELECT key_column, min_count, count(*) AS rows, {_LOSS} AS log_loss
           FROM (SELECT *, {_rate("min_count")} AS q FROM known) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY key_column ORDER BY round(log_loss, 9), min_count) = 1 AS chosen FROM losses
"""

_CANDIDATES = ["date_mod", *[c for c in P.category_cols if c not in P.excluded]]

CROSS_CANDIDATES_SQL = f"""
WITH lab AS (SELECT *, f_1 % 7 AS date_mod, row_number() OVER () AS rid FROM ({FILLED_LABELLED})),
long AS ({" UNION ALL ".join(f"SELECT rid, {i} AS i, '{c}' AS name, {c} AS v, f_1, is_installed AS y FROM lab" for i, c in enumerate(_CANDIDATES))}),
pairs AS (SELECT a.i AS a, b.i AS b, a.name AS col_a, b.name AS col_b, a.v AS va, b.v AS vb, a.f_1 = {P.validation_day} AS held, a.y
          FROM long a JOIN long b ON a.rid = b.rid AND a.i <= b.i),
fit AS (SELECT a, b, va, vb, sum(y) AS n, count(*) AS nn FROM pairs WHERE NOT held GROUP BY ALL),
prior AS (SELECT avg(is_installed) AS p FROM lab WHERE f_1 <> {P.validation_day}),
rated AS (SELECT t.a, t.b, t.y, {_rate("1000")} AS q
          FROM (SELECT h.a, h.b, h.y, p, coalesce(n, p) AS n, coalesce(nn, 1) AS nn
                FROM pairs h LEFT JOIN fit USING (a, b, va, vb), prior WHERE h.held) t),
losses AS (SELECT a, b, {_LOSS} AS log_loss FROM rated GROUP BY ALL),
sizes AS (SELECT a, b, count(*) AS categories FROM fit GROUP BY ALL),
names AS (SELECT DISTINCT i, name FROM long)
SELECT na.name AS col_a, nb.name AS col_b, categories, l.log_loss, la.log_loss AS log_loss_a, lb.log_loss AS log_loss_b
FROM losses l JOIN sizes USING (a, b) JOIN losses la ON la.a = l.a AND la.b = l.a JOIN losses lb ON lb.a = l.b AND lb.b = l.b
JOIN names na ON na.i = l.a JOIN names nb ON nb.i = l.b WHERE l.a < l.b
"""
