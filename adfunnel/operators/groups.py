"""Group-relative features of a (category, measure) pair.

For key ``a`` and value ``b`` every row gets thirteen columns describing its
group (the rows sharing ``a``, optionally within a ``scope`` such as the
delivery file) and the row's value relative to it:

* ``{a}_{b}_mean``, ``_median`` (exact; midpoint for even counts), ``_std``
  (sample; NULL for one row), ``_max``, ``_min``;
* ``{b}_div_{a}_{b}_mean`` = x / (mean + 1e-5), ``{b}_div_{a}_{b}_median`` =
  x / (median + 1e-5), ``{b}_minus_{a}_{b}_mean`` = x - mean,
  ``{b}_minus_{a}_{b}_mean_norm`` = (x - mean) / (std + 1e-9);
* ``{a}_{b}_mf1_1`` = median - mean, ``_mf1_2`` = its absolute value,
  ``_mf2`` = median / mean and ``_cv`` = std / mean, with no epsilon.

Division follows IEEE rules (see :func:`adfunnel.functions.div`).

The statistics of all pairs come from one ``groupBy(...).agg`` over
(pair, key, value) triples, with partial aggregation before the shuffle so only
statistic buffers move; each pair is joined back to the rows as a lookup.  A
window would instead send each whole group of wide rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions import div
from adfunnel.operators.joins import DEFAULT_BROADCAST_ROWS, Lookup
from adfunnel.operators.ordered import ranked_median

STAT_SUFFIXES = ("mean", "median", "std", "max", "min")
SHAPE_SUFFIXES = ("mf1_1", "mf1_2", "mf2", "cv")
MEDIAN_METHODS = ("exact", "ranked", "approx")


def stat_names(key: str, value: str) -> dict[str, str]:
    p = f"{key}_{value}"
    return {s: f"{p}_{s}" for s in (*STAT_SUFFIXES, *SHAPE_SUFFIXES)}


def relative_names(key: str, value: str) -> dict[str, str]:
    p = f"{key}_{value}"
    return {
        "div_mean": f"{value}_div_{p}_mean",
        "div_median": f"{value}_div_{p}_median",
        "minus_mean": f"{value}_minus_{p}_mean",
        "minus_mean_norm": f"{value}_minus_{p}_mean_norm",
    }


def feature_names(key: str, value: str) -> list[str]:
    """The thirteen output columns of a pair, in their conventional order."""
    s, r = stat_names(key, value), relative_names(key, value)
    return [
        s["mean"], s["median"], s["std"], s["max"], s["min"],
        r["div_mean"], r["div_median"], r["minus_mean"], r["minus_mean_norm"],
        s["mf1_1"], s["mf1_2"], s["mf2"], s["cv"],
    ]


def group_statistics(
    df: DataFrame,
    key: str,
    value: str,
    scope: Sequence[str] = (),
    median: str = "exact",
    approx_accuracy: int = 10000,
    with_shape: bool = True,
) -> DataFrame:
    """One row per group (``scope`` + ``key``): rows, mean, median, std, max, min and shape columns.

    ``median`` picks the median method:

    * ``"exact"``: Spark's exact percentile; its buffer holds the group's
      distinct values, which is small for quantized measures;
    * ``"ranked"``: exact, via a balanced distributed rank selection, for
      continuous measures whose hot groups hold many distinct values;
    * ``"approx"``: ``percentile_approx`` with rank error ``1/approx_accuracy``.
    """
    if median not in MEDIAN_METHODS:
        raise ValueError(f"median must be one of {MEDIAN_METHODS}, got {median!r}")
    groups = [*scope, key]
    names = stat_names(key, value)
    x = F.col(value).cast("double")
    aggs: list[Column] = [
        F.count(F.lit(1)).alias("rows"),
        F.avg(x).alias(names["mean"]),
        F.stddev_samp(x).alias(names["std"]),
        F.max(x).alias(names["max"]),
        F.min(x).alias(names["min"]),
    ]
    if median == "exact":
        aggs.insert(2, F.median(x).alias(names["median"]))
    elif median == "approx":
        aggs.insert(2, F.percentile_approx(x, 0.5, approx_accuracy).alias(names["median"]))
    stats = df.groupBy(*groups).agg(*aggs)
    if median == "ranked":
        med = ranked_median(df.select(*groups, x.alias(value)), groups, value, out=names["median"])
        stats = stats.join(med, on=groups, how="left")
    stats = stats.select(
        *groups, "rows", names["mean"], names["median"], names["std"], names["max"], names["min"]
    )
    return with_shape_columns(stats, key, value) if with_shape else stats


def with_shape_columns(stats: DataFrame, key: str, value: str) -> DataFrame:
    """Append median - mean, its absolute value, median / mean and std / mean."""
    n = stat_names(key, value)
    mean, med, std = F.col(n["mean"]), F.col(n["median"]), F.col(n["std"])
    return stats.withColumns(
        {
            n["mf1_1"]: med - mean,
            n["mf1_2"]: F.abs(med - mean),
            n["mf2"]: div(med, mean),
            n["cv"]: div(std, mean),
        }
    )


def relative_columns(key: str, value: str) -> dict[str, Column]:
    """Row-level columns relating ``value`` to its group's statistics (already joined)."""
    n, r = stat_names(key, value), relative_names(key, value)
    x = F.col(value).cast("double")
    mean, med, std = F.col(n["mean"]), F.col(n["median"]), F.col(n["std"])
    return {
        r["div_mean"]: div(x, mean + F.lit(1e-5)),
        r["div_median"]: div(x, med + F.lit(1e-5)),
        r["minus_mean"]: x - mean,
        r["minus_mean_norm"]: div(x - mean, std + F.lit(1e-9)),
    }


def group_features(
    df: DataFrame,
    key: str,
    value: str,
    scope: Sequence[str] = (),
    median: str = "exact",
    stats_from: DataFrame | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Append the thirteen group-relative columns of (``key``, ``value``) to every row of ``df``.

    ``stats_from`` is the population the statistics are computed over (``df``
    by default); rows whose group is absent from it get NULL statistics.  The
    statistics table is broadcast only when its measured size allows.
    """
    return pair_features(df, [(key, value)], scope, {value: median}, stats_from, max_broadcast_rows)


def pair_statistics(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    scope: Sequence[str] = (),
    medians: dict[str, str] | None = None,
) -> DataFrame:
    """Statistics of several (key, value) pairs in one scan and one shuffle.

    Each row emits one (pair, key, value) triple per pair; the triples are
    partially aggregated per (scope, pair, key) before the shuffle.  Result:
    scope columns, ``_pair`` (index into ``pairs``), ``_key`` (the key's value
    as a long), rows, mean, median, std, max, min.  Pairs whose median method
    is ``"ranked"`` get their exact median from :func:`ranked_median`, so a
    continuous measure's hot group never builds one large value buffer.
    """
    medians = medians or {}
    methods = [medians.get(v, "exact") for _, v in pairs]
    bad = [m for m in methods if m not in MEDIAN_METHODS]
    if bad:
        raise ValueError(f"median must be one of {MEDIAN_METHODS}, got {bad}")
    triples = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("_pair"), F.col(k).cast("long").alias("_key"), F.col(v).cast("double").alias("_x"))
                for i, (k, v) in enumerate(pairs)
            ]
        )
    )
    long = df.select(*scope, triples.alias("_t")).select(*scope, "_t.*")
    pair = F.col("_pair")
    x = F.col("_x")

    def only(method: str):
        ids = [i for i, m in enumerate(methods) if m == method]
        return F.when(pair.isin(*ids), x) if ids else F.lit(None).cast("double")

    groups = [*scope, "_pair", "_key"]
    stats = long.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(x).alias("mean"),
        F.coalesce(F.median(only("exact")), F.percentile_approx(only("approx"), 0.5, 10000).cast("double")).alias(
            "median"
        ),
        F.stddev_samp(x).alias("std"),
        F.max(x).alias("max"),
        F.min(x).alias("min"),
    )
    ranked_ids = [i for i, m in enumerate(methods) if m == "ranked"]
    if ranked_ids:
        med = ranked_median(long.where(pair.isin(*ranked_ids)), groups, "_x", out="_ranked")
        stats = stats.join(med, on=groups, how="left").select(
            *groups, "rows", "mean", F.coalesce("median", "_ranked").alias("median"), "std", "max", "min"
        )
    return stats


class PairStats:
    """Fitted statistics of several (key, value) pairs, applicable to any frame holding the keys.

    The table is persisted once and its group count per pair measured once, so
    each pair's lookup is broadcast only when that count allows.  Applying to a
    stream joins the static table to each micro-batch.
    """

    def __init__(self, stats: DataFrame, pairs: Sequence[tuple[str, str]], scope: Sequence[str] = (),
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS):
        self.stats = stats.persist(StorageLevel.MEMORY_AND_DISK)
        self.pairs = list(pairs)
        self.scope = list(scope)
        self.max_broadcast_rows = max_broadcast_rows
        self.sizes = {r["_pair"]: r["count"] for r in self.stats.groupBy("_pair").count().collect()}

    @classmethod
    def fit(cls, df: DataFrame, pairs: Sequence[tuple[str, str]], scope: Sequence[str] = (),
            medians: dict[str, str] | None = None, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> "PairStats":
        needed = sorted({c for p in pairs for c in p} | set(scope))
        return cls(pair_statistics(df.select(*needed), pairs, scope, medians), pairs, scope, max_broadcast_rows)

    @property
    def broadcastable(self) -> bool:
        return all(rows <= self.max_broadcast_rows for rows in self.sizes.values())

    def lookup(self, i: int) -> Lookup:
        key, value = self.pairs[i]
        n = stat_names(key, value)
        table = self.stats.where(F.col("_pair") == i).select(
            *self.scope, F.col("_key").alias(key), *[F.col(s).alias(n[s]) for s in STAT_SUFFIXES]
        )
        return Lookup(with_shape_columns(table, key, value), self.max_broadcast_rows, rows=self.sizes.get(i, 0))

    def apply(self, df: DataFrame) -> DataFrame:
        """Append every pair's thirteen columns; a group absent from the fitted table gets NULL statistics."""
        out = df
        for i, (key, value) in enumerate(self.pairs):
            out = self.lookup(i).join(out, on=[*self.scope, key], how="left").withColumns(relative_columns(key, value))
        return out.select(*df.columns, *[c for k, v in self.pairs for c in feature_names(k, v)])


def pair_features(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    scope: Sequence[str] = (),
    medians: dict[str, str] | None = None,
    stats_from: DataFrame | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Append the thirteen group-relative columns of every (key, value) pair to every row of ``df``.

    All pairs' statistics come from one aggregation (:func:`pair_statistics`)
    over ``stats_from`` (``df`` by default), then each pair is joined back as
    a lookup on its key.
    """
    fitted = PairStats.fit(df if stats_from is None else stats_from, pairs, scope, medians, max_broadcast_rows)
    return fitted.apply(df)


def pair_median_method(value: str, continuous: Sequence[str]) -> str:
    """'ranked' for continuous measures (many distinct values), 'exact' otherwise."""
    return "ranked" if value in continuous else "exact"
