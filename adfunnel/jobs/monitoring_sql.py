"""Reference SQL (DuckDB) stating the results of the monitoring jobs."""

from __future__ import annotations

from adfunnel.config import PRESET
from adfunnel.jobs.sqlparts import FILLED_LABELLED, FILLED_SCORING

P = PRESET
_PAST = """
{k}_days AS (SELECT d.f_1, d.{k}, count(l.f_1) FILTER (l.f_1 >= d.f_1 - 7) AS {k}_week_rows,
                    avg(l.is_installed) FILTER (l.f_1 >= d.f_1 - 7) AS {k}_week_rate, d.f_1 - max(l.f_1) AS {k}_gap
             FROM (SELECT DISTINCT f_1, {k} FROM wanted) d LEFT JOIN lab l ON l.{k} = d.{k} AND l.f_1 < d.f_1 GROUP BY d.f_1, d.{k})"""

CATEGORY_HISTORY_SQL = f"""
WITH lab AS ({FILLED_LABELLED}), sco AS ({FILLED_SCORING}),
wanted AS (SELECT f_0, f_1, {", ".join(P.beta_keys)} FROM lab UNION ALL SELECT f_0, f_1, {", ".join(P.beta_keys)} FROM sco),
{", ".join(_PAST.format(k=k) for k in P.beta_keys)}
SELECT f_0, f_1, {", ".join(f"{k}_week_rows, {k}_week_rate, {k}_gap" for k in P.beta_keys)}
FROM wanted {" ".join(f"JOIN {k}_days USING (f_1, {k})" for k in P.beta_keys)}
"""

_FEATURES = [c for c in P.feature_cols if c != P.day_col]


def _long(table: str, labelled: str) -> str:
    columns = ", ".join(f"{c}::DOUBLE" for c in _FEATURES)
    return (f"SELECT source_file, {labelled} AS labelled, unnest([{', '.join(repr(c) for c in _FEATURES)}]) AS feature, "
            f"unnest([{columns}]) AS x FROM {table}")


# Every delivery meets every value of a feature, so this suits small tables only.
DELIVERY_DRIFT_SQL = f"""
WITH raw AS ({_long("impressions", "true")} UNION ALL {_long("score_impressions", "false")}),
long AS (SELECT source_file, labelled, feature, CASE WHEN isnan(x) THEN NULL ELSE x END AS x FROM raw),
deliveries AS (SELECT source_file, labelled, feature, count(*) AS n, count(x) AS present FROM long GROUP BY ALL),
peers AS (SELECT d.source_file, d.labelled, d.feature, sum(p.n) AS n, sum(p.present) AS present
          FROM deliveries d JOIN deliveries p ON p.feature = d.feature AND p.labelled AND NOT (d.labelled AND p.source_file = d.source_file) GROUP BY ALL),
counts AS (SELECT source_file, labelled, feature, x, count(*) AS n FROM long WHERE x IS NOT NULL GROUP BY ALL),
everyone AS (SELECT feature, x, coalesce(sum(n) FILTER (labelled), 0) AS n FROM counts GROUP BY ALL),
grid AS (SELECT d.source_file, d.labelled, d.feature, e.x, coalesce(c.n, 0) AS own, e.n - CASE WHEN d.labelled THEN coalesce(c.n, 0) ELSE 0 END AS peer
         FROM deliveries d JOIN everyone e USING (feature) LEFT JOIN counts c ON c.source_file = d.source_file AND c.labelled = d.labelled AND c.feature = d.feature AND c.x = e.x),
shares AS (SELECT source_file, labelled, feature, sum(own) OVER w AS own, sum(peer) OVER w AS peer FROM grid
           WINDOW w AS (PARTITION BY source_file, labelled, feature ORDER BY x)),
gaps AS (SELECT s.source_file, s.labelled, s.feature, max(abs(own / nullif(d.present, 0) - peer / nullif(p.present, 0))) AS distance
         FROM shares s JOIN deliveries d USING (source_file, labelled, feature) LEFT JOIN peers p USING (source_file, labelled, feature) GROUP BY ALL)
SELECT d.source_file, d.labelled, d.feature, (d.n - d.present) / d.n AS missing_share, (p.n - p.present) / p.n AS peer_missing_share, distance
FROM deliveries d LEFT JOIN peers p USING (source_file, labelled, feature) LEFT JOIN gaps USING (source_file, labelled, feature)
"""
