"""Reference SQL (DuckDB) stating the results of the target-encoding jobs."""

from __future__ import annotations

from adfunnel.config import PRESET
from adfunnel.jobs.sqlparts import (
    FILLED_LABELLED,
    FILLED_SCORING,
    ieee_div,
    posterior_sql,
    smoothed_rate_sql,
    split_sql,
    statistic_sql,
)

P = PRESET
_STATS = ("mean", "mode", "median", "var", "skewness", "kurtosis")

SCORING_INSTALL_RATE_SQL = f"""
WITH lab AS ({FILLED_LABELLED}), sco AS ({FILLED_SCORING}),
prior AS (SELECT sum(is_installed)::DOUBLE / count(*) AS p FROM lab),
cnt AS (SELECT f_4, sum(is_installed)::DOUBLE AS n, count(*)::DOUBLE AS nn FROM lab GROUP BY f_4),
ids AS (SELECT DISTINCT f_0, f_4 FROM sco),
j AS (SELECT ids.f_0, coalesce(cnt.n, prior.p) AS n, coalesce(cnt.nn, 1.0) AS nn, prior.p
      FROM ids CROSS JOIN prior LEFT JOIN cnt USING (f_4))
SELECT f_0 AS RowId, 0::INTEGER AS is_clicked, {smoothed_rate_sql('n', 'nn', 'p', P.min_count)} AS is_installed FROM j
"""

TARGET_PRIOR_SQL = f"""
WITH lab AS ({FILLED_LABELLED})
SELECT count(*)::BIGINT AS rows, sum(is_installed)::BIGINT AS installs,
       sum(is_installed)::DOUBLE / count(*) AS prior FROM lab
"""

TARGET_COUNTS_SQL = f"""
WITH lab AS ({FILLED_LABELLED})
SELECT f_4, sum(is_installed)::BIGINT AS successes, count(*)::BIGINT AS trials FROM lab GROUP BY f_4
"""


def _key_counts(key: str) -> str:
    return f"SELECT '{key}' AS key_column, {key} AS category, sum(is_installed)::BIGINT AS successes, count(*)::BIGINT AS trials FROM lab GROUP BY {key}"


FIT_BETA_ENCODER_SQL = f"""
WITH lab AS ({FILLED_LABELLED}),
prior AS (SELECT sum(is_installed)::DOUBLE / count(*) AS p FROM lab),
c AS ({' UNION ALL '.join(_key_counts(k) for k in P.beta_keys)})
SELECT key_column, category, successes, trials, prior.p AS prior FROM c CROSS JOIN prior
"""

_F4_ATTACH = f"""
lab AS ({FILLED_LABELLED}), sco AS ({FILLED_SCORING}),
prior AS (SELECT sum(is_installed)::DOUBLE / count(*) AS p FROM lab),
cnt AS (SELECT f_4, sum(is_installed)::DOUBLE AS n, count(*)::DOUBLE AS nn FROM lab GROUP BY f_4)
"""

BETA_UNSEEN_SQL = f"""
WITH {_F4_ATTACH}
SELECT sco.f_0, sco.f_4, cnt.nn IS NOT NULL AS seen,
       coalesce(cnt.n, prior.p) AS successes, coalesce(cnt.nn, 1.0) AS trials
FROM sco CROSS JOIN prior LEFT JOIN cnt USING (f_4)
"""

_A, _B = posterior_sql("coalesce(cnt.n, prior.p)", "coalesce(cnt.nn, 1.0)", "prior.p", P.min_count)

BETA_POSTERIOR_SQL = f"""
WITH {_F4_ATTACH}
SELECT sco.f_0, sco.f_4, {_A} AS alpha, {_B} AS beta
FROM sco CROSS JOIN prior LEFT JOIN cnt USING (f_4)
"""

BETA_STATS_SQL = f"""
WITH {_F4_ATTACH},
cats AS (SELECT f_4 FROM lab UNION SELECT f_4 FROM sco),
ab AS (SELECT cats.f_4, {_A} AS a, {_B} AS b FROM cats CROSS JOIN prior LEFT JOIN cnt USING (f_4))
SELECT f_4, {', '.join(f'{statistic_sql(s, "a", "b")} AS {s}' for s in _STATS)} FROM ab
"""


def _encoded_rows(keys, stats, min_count: int, impute: bool, fit_filter: str = "TRUE") -> str:
    """Per input table, every row with ``{key}_{stat}``; undefined values take the per-table row median."""
    ctes = [f"lab AS ({FILLED_LABELLED})", f"sco AS ({FILLED_SCORING})",
            f"fit AS (SELECT * FROM lab WHERE {fit_filter})",
            "prior AS (SELECT sum(is_installed)::DOUBLE / count(*) AS p FROM fit)"]
    for k in keys:
        ctes.append(f"cnt_{k} AS (SELECT {k}, sum(is_installed)::DOUBLE AS n, count(*)::DOUBLE AS nn FROM fit GROUP BY {k})")
    rows = "SELECT f_0, 'labelled' AS source, " + ", ".join(keys) + " FROM lab UNION ALL SELECT f_0, 'scoring', " + ", ".join(keys) + " FROM sco"
    ctes.append(f"rows AS ({rows})")
    sel, joins = [], []
    for k in keys:
        a, b = posterior_sql(f"coalesce(cnt_{k}.n, prior.p)", f"coalesce(cnt_{k}.nn, 1.0)", "prior.p", min_count)
        for s in stats:
            sel.append(f"{statistic_sql(s, a, b)} AS {k}_{s}")
        joins.append(f"LEFT JOIN cnt_{k} ON rows.{k} = cnt_{k}.{k}")
    ctes.append(f"enc AS (SELECT rows.f_0, rows.source, {', '.join(sel)} FROM rows CROSS JOIN prior {' '.join(joins)})")
    cols = [f"{k}_{s}" for k in keys for s in stats]
    if not impute:
        return "WITH " + ",\n".join(ctes) + f"\nSELECT f_0, source, {', '.join(cols)} FROM enc"
    meds = ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in cols)
    ctes.append(f"med AS (SELECT source, {meds} FROM enc GROUP BY source)")
    out = ", ".join(f"coalesce(enc.{c}, med.m_{c}) AS {c}" for c in cols)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT enc.f_0, enc.source, {out} FROM enc JOIN med USING (source)"


MEDIAN_IMPUTE_SQL = _encoded_rows(("f_13",), ("skewness", "kurtosis"), 1, impute=True)

BETA_ENCODE_SQL = _encoded_rows(P.beta_keys, _STATS, P.min_count, impute=True)

BETA_ENCODE_TRAIN_ONLY_SQL = f"""
WITH lab AS ({FILLED_LABELLED}), sco AS ({FILLED_SCORING}),
fit AS (SELECT * FROM lab WHERE f_1 <> {P.validation_day}),
prior AS (SELECT sum(is_installed)::DOUBLE / count(*) AS p FROM fit),
{', '.join(f"cnt_{k} AS (SELECT {k}, sum(is_installed)::DOUBLE AS n, count(*)::DOUBLE AS nn FROM fit GROUP BY {k})" for k in P.beta_keys)},
rows AS (SELECT f_0, f_1, {', '.join(P.beta_keys)} FROM lab UNION ALL SELECT f_0, f_1, {', '.join(P.beta_keys)} FROM sco)
SELECT rows.f_0, {split_sql('rows.f_1')} AS split,
  {', '.join(f"{smoothed_rate_sql(f'coalesce(cnt_{k}.n, prior.p)', f'coalesce(cnt_{k}.nn, 1.0)', 'prior.p', P.min_count)} AS {k}_mean" for k in P.beta_keys)}
FROM rows CROSS JOIN prior {' '.join(f'LEFT JOIN cnt_{k} ON rows.{k} = cnt_{k}.{k}' for k in P.beta_keys)}
"""

ENGAGED_DATASET_SQL = f"""
WITH lab AS ({FILLED_LABELLED}), sco AS ({FILLED_SCORING}),
eng AS (SELECT * FROM lab WHERE is_clicked = 1 OR is_installed = 1),
prior AS (SELECT sum(is_installed)::DOUBLE / count(*) AS p FROM eng),
cnt AS (SELECT f_4, sum(is_installed)::DOUBLE AS n, count(*)::DOUBLE AS nn FROM eng GROUP BY f_4),
rows AS (SELECT f_0, f_1, is_installed, f_4 FROM eng UNION ALL SELECT f_0, f_1, NULL::INTEGER, f_4 FROM sco)
SELECT rows.f_0, {split_sql('rows.f_1')} AS split, rows.is_installed,
  {smoothed_rate_sql('coalesce(cnt.n, prior.p)', 'coalesce(cnt.nn, 1.0)', 'prior.p', P.min_count)} AS f_4_mean
FROM rows CROSS JOIN prior LEFT JOIN cnt USING (f_4)
"""

UNSEEN_CATEGORY_SHARE_SQL = f"""
WITH lab AS ({FILLED_LABELLED}), sco AS ({FILLED_SCORING}),
{', '.join(f"seen_{k} AS (SELECT DISTINCT {k} FROM lab)" for k in P.beta_keys)}
{' UNION ALL '.join(f"SELECT '{k}' AS key_column, count(*)::BIGINT AS rows, count(*) FILTER (WHERE seen_{k}.{k} IS NULL)::BIGINT AS unseen_rows, (count(*) FILTER (WHERE seen_{k}.{k} IS NULL))::DOUBLE / count(*) AS unseen_share FROM sco LEFT JOIN seen_{k} ON sco.{k} = seen_{k}.{k}" for k in P.beta_keys)}
"""

CATEGORY_DRIFT_SQL = f"""
WITH lab AS ({FILLED_LABELLED}), sco AS ({FILLED_SCORING}),
l AS ({' UNION ALL '.join(f"SELECT '{k}' AS key_column, {k} AS category, count(*)::BIGINT AS labelled_rows, sum(is_installed)::DOUBLE / count(*) AS install_rate FROM lab GROUP BY {k}" for k in P.beta_keys)}),
s AS ({' UNION ALL '.join(f"SELECT '{k}' AS key_column, {k} AS category, count(*)::BIGINT AS scoring_rows FROM sco GROUP BY {k}" for k in P.beta_keys)}),
b AS (SELECT coalesce(l.key_column, s.key_column) AS key_column, coalesce(l.category, s.category) AS category,
             coalesce(l.labelled_rows, 0) AS labelled_rows, l.install_rate, coalesce(s.scoring_rows, 0) AS scoring_rows
      FROM l FULL OUTER JOIN s ON l.key_column = s.key_column AND l.category = s.category),
t AS (SELECT *, {ieee_div('labelled_rows', 'sum(labelled_rows) OVER (PARTITION BY key_column)')} AS labelled_share,
             {ieee_div('scoring_rows', 'sum(scoring_rows) OVER (PARTITION BY key_column)')} AS scoring_share FROM b)
SELECT key_column, category, labelled_rows, install_rate, scoring_rows, labelled_share, scoring_share,
       {ieee_div('scoring_share', 'labelled_share')} AS share_ratio
FROM t
"""
