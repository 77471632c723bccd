"""Multiset comparison of a Spark result with a DuckDB result, tolerant to float rounding."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, np.ma.core.MaskedConstant):
        return None
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}" if math.isfinite(v) else str(v)))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isinf(a) or isinstance(b, float) and math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    res = con.execute(sql).fetchdf()
    res = res[list(columns)]
    return [tuple(_norm(v) for v in row) for row in res.itertuples(index=False, name=None)]


def assert_same_rows(spark_df, con, sql, columns=None, rtol=1e-9, atol=1e-9, key=None):
    """Spark rows equal DuckDB rows as multisets (floats within tolerance)."""
    columns = list(columns or spark_df.columns)
    got = rows_of_spark(spark_df, columns)
    exp = rows_of_duck(con, sql, columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if key:
        idx = [columns.index(k) for k in key]
        gk = {tuple(r[i] for i in idx): r for r in got}
        ek = {tuple(r[i] for i in idx): r for r in exp}
        assert len(gk) == len(got), "key is not unique in result"
        assert gk.keys() == ek.keys(), "keys differ"
        pairs = [(gk[k], ek[k]) for k in ek]
    else:
        pairs = list(zip(sorted(got, key=_sort_key), sorted(exp, key=_sort_key)))
    bad = [(g, e) for g, e in pairs if not _close(g, e, rtol, atol)]
    assert not bad, f"{len(bad)} rows differ, e.g. got {bad[0][0]} expected {bad[0][1]}"
