"""Reference SQL (DuckDB) stating the results of the group-relative feature jobs."""

from __future__ import annotations

from adfunnel.config import PRESET
from adfunnel.jobs.sqlparts import FILLED_LABELLED, FILLED_SCORING, ieee_div, quantized_sql

P = PRESET
_STACKED_FILLED = (
    f"SELECT * EXCLUDE (is_clicked, is_installed) FROM ({FILLED_LABELLED}) UNION ALL BY NAME {FILLED_SCORING}"
)


def _x(col: str) -> str:
    return quantized_sql(col, P.steps[col]) if col in P.steps else col


def _stats_cte(name: str, key: str, value: str, scope: str = "") -> str:
    p = f"{key}_{value}"
    groups = f"{scope}, {key}" if scope else key
    return (
        f"{name} AS (SELECT {groups}, count(*)::BIGINT AS rows, avg({value}) AS {p}_mean, median({value}) AS {p}_median, "
        f"stddev_samp({value}) AS {p}_std, max({value}) AS {p}_max, min({value}) AS {p}_min FROM pop GROUP BY {groups})"
    )


def _shape(key: str, value: str, t: str) -> list[str]:
    p = f"{t}.{key}_{value}"
    n = f"{key}_{value}"
    return [
        f"{p}_median - {p}_mean AS {n}_mf1_1",
        f"abs({p}_median - {p}_mean) AS {n}_mf1_2",
        f"{ieee_div(f'{p}_median', f'{p}_mean')} AS {n}_mf2",
        f"{ieee_div(f'{p}_std', f'{p}_mean')} AS {n}_cv",
    ]


def _features(key: str, value: str, t: str) -> list[str]:
    p = f"{t}.{key}_{value}"
    n = f"{key}_{value}"
    x = f"pop.{value}"
    return [
        f"{p}_mean AS {n}_mean", f"{p}_median AS {n}_median", f"{p}_std AS {n}_std",
        f"{p}_max AS {n}_max", f"{p}_min AS {n}_min",
        f"{ieee_div(x, f'{p}_mean + 1e-5')} AS {value}_div_{n}_mean",
        f"{ieee_div(x, f'{p}_median + 1e-5')} AS {value}_div_{n}_median",
        f"{x} - {p}_mean AS {value}_minus_{n}_mean",
        f"{ieee_div(f'{x} - {p}_mean', f'{p}_std + 1e-9')} AS {value}_minus_{n}_mean_norm",
        *_shape(key, value, t),
    ]


def _pop(cols, extra: str = "") -> str:
    sel = ", ".join(f"{_x(c)} AS {c}" for c in cols)
    return f"pop AS (SELECT f_0, source_file, {sel} FROM ({_STACKED_FILLED}) {extra})"


GROUP_STATS_SQL = f"""
WITH {_pop(['f_4', 'f_54'])}, {_stats_cte('s', 'f_4', 'f_54')}
SELECT * FROM s
"""

GROUP_RELATIVE_SQL = f"""
WITH {_pop(['f_4', 'f_54'])}, {_stats_cte('s', 'f_4', 'f_54')}
SELECT pop.f_0, {', '.join(_features('f_4', 'f_54', 's')[5:9])}
FROM pop JOIN s USING (f_4)
"""

GROUP_SHAPE_SQL = f"""
WITH {_pop(['f_4', 'f_54'])}, {_stats_cte('s', 'f_4', 'f_54')}
SELECT s.f_4, {', '.join(_shape('f_4', 'f_54', 's'))} FROM s
"""


def _pairs_sql(pairs, scope: str = "") -> str:
    cols = sorted({c for pr in pairs for c in pr})
    ctes = [_pop(cols)] + [_stats_cte(f"s{i}", k, v, scope) for i, (k, v) in enumerate(pairs)]
    sel = ["pop.f_0"] + (["pop.source_file"] if scope else [])
    joins = []
    for i, (k, v) in enumerate(pairs):
        sel += _features(k, v, f"s{i}")
        cond = f"pop.{k} = s{i}.{k}" + (f" AND pop.{scope} = s{i}.{scope}" if scope else "")
        joins.append(f"JOIN s{i} ON {cond}")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT {', '.join(sel)} FROM pop {' '.join(joins)}"


GROUP_FEATURES_BY_SHARD_SQL = _pairs_sql(P.shard_pairs, scope="source_file")

GROUP_FEATURES_GLOBAL_SQL = _pairs_sql(P.global_pairs)

GROUP_FEATURES_ENGAGED_SQL = f"""
WITH pop AS (
  SELECT f_4, {_x('f_54')} AS f_54 FROM ({FILLED_LABELLED}) WHERE is_clicked = 1 OR is_installed = 1
  UNION ALL SELECT f_4, {_x('f_54')} FROM ({FILLED_SCORING}))
SELECT f_4, count(*)::BIGINT AS rows, avg(f_54) AS f_4_f_54_mean, median(f_54) AS f_4_f_54_median,
       stddev_samp(f_54) AS f_4_f_54_std
FROM pop GROUP BY f_4
"""
