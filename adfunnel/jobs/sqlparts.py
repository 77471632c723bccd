"""Reusable fragments of the reference SQL that states what several jobs return.

The statements are written for DuckDB over views named after the tables
(``impressions``, ``score_impressions``, ``cross_codes``, ``stage_scores``).
They are an independent statement of each job's result, used by the tests.
"""

from __future__ import annotations

from adfunnel.config import PRESET


def ieee_div(a: str, b: str) -> str:
    """SQL division with IEEE infinities and NULL for 0/0 (and NULL operands)."""
    return f"(CASE WHEN ({b}) = 0 AND ({a}) = 0 THEN NULL ELSE ({a})::DOUBLE / ({b})::DOUBLE END)"


def filled_columns(labelled: bool = True, extra: str = "") -> str:
    """Select list filling every numeric column with 0 (NaN included), keeping names and types."""
    p = PRESET
    cols = [f"coalesce({p.id_col}, 0) AS {p.id_col}", f"coalesce({p.day_col}, 0) AS {p.day_col}"]
    cols += [f"coalesce({c}, 0) AS {c}" for c in p.category_cols]
    cols += [f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}" for c in (*p.flag_cols, *p.measure_cols)]
    if labelled:
        cols += [f"coalesce({p.click_col}, 0) AS {p.click_col}", f"coalesce({p.install_col}, 0) AS {p.install_col}"]
    cols += [p.shard_col, p.arrival_col]
    if extra:
        cols.append(extra)
    return ", ".join(cols)


FILLED_LABELLED = f"SELECT {filled_columns(True)} FROM impressions"
FILLED_SCORING = f"SELECT {filled_columns(False)} FROM score_impressions"


def posterior_sql(n: str, big_n: str, p: str, min_count: int) -> tuple[str, str]:
    m = f"greatest({min_count}.0 - ({big_n}), 0.0)"
    alpha = f"(({p}) * {m} + ({n}))"
    beta = f"((1.0 - ({p})) * {m} + ({big_n}) - ({n}))"
    return alpha, beta


def statistic_sql(stat: str, a: str, b: str) -> str:
    s = f"({a} + {b})"
    forms = {
        "mean": ieee_div(a, s),
        "mode": ieee_div(f"{a} - 1.0", f"{s} - 2.0"),
        "median": ieee_div(f"{a} - 1.0/3.0", f"{s} - 2.0/3.0"),
        "var": ieee_div(f"{a} * {b}", f"pow({s}, 2) * ({s} + 1.0)"),
        "skewness": ieee_div(f"{a} - {b}", f"sqrt({a} * {b} * ({s} + 1.0))"),
        "kurtosis": f"({ieee_div(f'{a} * {b} * ({s} + 1.0)', f'({s} + 2.0) * {s} * ({a} * {b})')} - 3.0)",
    }
    return forms[stat]


def smoothed_rate_sql(n: str, big_n: str, p: str, min_count: int) -> str:
    a, b = posterior_sql(n, big_n, p, min_count)
    return statistic_sql("mean", a, b)


def split_sql(day: str) -> str:
    p = PRESET
    return f"(CASE WHEN {day} = {p.scoring_day} THEN 'scoring' WHEN {day} = {p.validation_day} THEN 'validation' ELSE 'train' END)"


def quantized_sql(col: str, step: float) -> str:
    return f"round_even({col} / {step!r}, 0)"
