"""Reference SQL (DuckDB) stating the results of the data and score quality jobs."""

from __future__ import annotations

from adfunnel.config import PRESET
from adfunnel.jobs.sqlparts import FILLED_LABELLED, smoothed_rate_sql

P = PRESET

DAILY_LABEL_RATES_SQL = """
WITH t AS (SELECT f_1, coalesce(is_clicked, 0) AS c, coalesce(is_installed, 0) AS i FROM impressions)
SELECT f_1, count(*)::BIGINT AS rows, sum(c)::BIGINT AS clicks, sum(i)::BIGINT AS installs,
       sum(c)::DOUBLE / count(*) AS click_rate, sum(i)::DOUBLE / count(*) AS install_rate,
       CASE WHEN sum(c) > 0 THEN sum(CASE WHEN c = 1 THEN i ELSE 0 END)::DOUBLE / sum(c) END AS install_given_click
FROM t GROUP BY f_1
"""

SHARD_PROFILE_SQL = """
WITH u AS (SELECT source_file, f_0, f_1, TRUE AS labelled FROM impressions
           UNION ALL SELECT source_file, f_0, f_1, FALSE FROM score_impressions)
SELECT source_file, count(*)::BIGINT AS rows, count(DISTINCT f_0)::BIGINT AS distinct_ids,
       (count(*) - count(DISTINCT f_0))::BIGINT AS repeated_rows, min(f_1) AS min_day, max(f_1) AS max_day,
       bool_or(labelled) AS labelled
FROM u GROUP BY source_file
"""

_SCORES = f"""
lab AS ({FILLED_LABELLED}),
fit AS (SELECT * FROM lab WHERE f_1 <> {P.validation_day}),
prior AS (SELECT sum(is_installed)::DOUBLE / count(*) AS p FROM fit),
cnt AS (SELECT f_4, sum(is_installed)::DOUBLE AS n, count(*)::DOUBLE AS nn FROM fit GROUP BY f_4),
ev AS (SELECT lab.is_installed AS y,
          round({smoothed_rate_sql('coalesce(cnt.n, prior.p)', 'coalesce(cnt.nn, 1.0)', 'prior.p', P.min_count)}, 9) AS q
       FROM lab CROSS JOIN prior LEFT JOIN cnt USING (f_4) WHERE lab.f_1 = {P.validation_day})
"""

AUC_SQL = f"""
WITH {_SCORES},
pos AS (SELECT q FROM ev WHERE y = 1), neg AS (SELECT q FROM ev WHERE y = 0),
wins AS (SELECT sum(CASE WHEN pos.q > neg.q THEN 1.0 WHEN pos.q = neg.q THEN 0.5 ELSE 0.0 END) AS w
         FROM pos, neg)
SELECT (SELECT count(*) FROM ev)::BIGINT AS rows, (SELECT count(*) FROM pos)::BIGINT AS positives,
       CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
            THEN (SELECT w FROM wins) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc
"""

LOG_LOSS_SQL = f"""
WITH {_SCORES},
c AS (SELECT y, least(greatest(q, 1e-15), 1.0 - 1e-15) AS q FROM ev)
SELECT count(*)::BIGINT AS rows, avg(-(y * ln(q) + (1 - y) * ln(1.0 - q))) AS log_loss FROM c
"""

CALIBRATION_WEIGHT_FIT_SQL = f"""
WITH {_SCORES},
grid AS (SELECT k / 1000.0 AS w FROM range(500, 2001) t(k)),
c AS (SELECT grid.w, ev.y,
        least(greatest(CASE WHEN ev.q = 0 THEN 0.0 ELSE ev.q / (ev.q + (1.0 - ev.q) / grid.w) END, 1e-15), 1.0 - 1e-15) AS q
      FROM ev, grid),
l AS (SELECT w, avg(-(y * ln(q) + (1 - y) * ln(1.0 - q))) AS loss FROM c GROUP BY w)
SELECT (SELECT w FROM l ORDER BY loss, w LIMIT 1)::DOUBLE AS w, (SELECT min(loss) FROM l) AS log_loss,
       (SELECT loss FROM l WHERE w = 1.0) AS log_loss_uncalibrated
"""
