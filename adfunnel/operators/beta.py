"""Beta-posterior target encoding.

For a category with ``n`` successes in ``N`` labelled rows and a prior rate
``p`` (the target's mean over the fitted rows), the category is topped up with
``m = max(N_min - N, 0)`` pseudo-rows at the prior rate:

    alpha = p*m + n,   beta = (1 - p)*m + N - n,   s = alpha + beta = max(N, N_min)

A category never seen while fitting gets ``n = p`` and ``N = 1``.  Six
statistics of the posterior are offered:

* ``mean`` = alpha / s, ``mode`` = (alpha - 1) / (s - 2),
  ``median`` = (alpha - 1/3) / (s - 2/3) (closed-form approximation, unclamped),
  ``var`` = alpha*beta / (s^2 (s + 1));
* ``skewness`` = (alpha - beta) / sqrt(alpha*beta*(s + 1)) and
  ``kurtosis`` = alpha*beta*(s + 1) / ((s + 2)*s*alpha*beta) - 3.  These two are
  this project's own definitions, not the Beta distribution's textbook moments:
  the skewness has the opposite sign and another scale, and the kurtosis
  depends only on ``s`` except that it is undefined when alpha*beta = 0.

Division follows IEEE rules; an undefined value (0/0) can be imputed with the
median of the column's defined values over the rows being transformed.

Fitting is one scan and one shuffle for all keys: each row emits one
(key column, category) pair per key, partially aggregated before the shuffle.
Transforming joins one small counts table per key, broadcast when its measured
size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.functions import div
from adfunnel.operators.joins import DEFAULT_BROADCAST_ROWS, Lookup
from adfunnel.session import materialize

STATISTICS = ("mean", "mode", "median", "var", "skewness", "kurtosis")
# the statistics that can be 0/0 (undefined) and so may need imputation
UNDEFINABLE = ("mode", "kurtosis")

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("key_column", T.StringType()),
        T.StructField("category", T.LongType()),
        T.StructField("successes", T.LongType()),
        T.StructField("trials", T.LongType()),
        T.StructField("prior", T.DoubleType()),
    ]
)


def check_statistics(stats: Sequence[str]) -> list[str]:
    bad = [s for s in stats if s not in STATISTICS]
    if bad:
        raise ValueError(f"unknown Beta statistics {bad}; choose from {STATISTICS}")
    return list(stats)


def posterior(successes: Column, trials: Column, prior: Column, min_count: int) -> tuple[Column, Column]:
    """(alpha, beta) after topping the category up to ``min_count`` rows at the prior rate."""
    n, big_n = successes.cast("double"), trials.cast("double")
    m = F.greatest(F.lit(float(min_count)) - big_n, F.lit(0.0))
    alpha = prior * m + n
    beta = (F.lit(1.0) - prior) * m + big_n - n
    return alpha, beta


def statistic(stat: str, alpha: Column, beta: Column, total: Column | None = None) -> Column:
    """One posterior statistic; see the module docstring for the formulas.

    ``total`` is alpha + beta when it is already available as a column.
    """
    s = alpha + beta if total is None else total
    if stat == "mean":
        return div(alpha, s)
    if stat == "mode":
        return div(alpha - F.lit(1.0), s - F.lit(2.0))
    if stat == "median":
        return div(alpha - F.lit(1.0 / 3.0), s - F.lit(2.0 / 3.0))
    if stat == "var":
        return div(alpha * beta, F.pow(s, 2) * (s + F.lit(1.0)))
    if stat == "skewness":
        return div(alpha - beta, F.sqrt(alpha * beta * (s + F.lit(1.0))))
    if stat == "kurtosis":
        return div(alpha * beta * (s + F.lit(1.0)), (s + F.lit(2.0)) * s * (alpha * beta)) - F.lit(3.0)
    raise ValueError(f"unknown Beta statistic {stat!r}; choose from {STATISTICS}")


def smoothed_rate(successes: Column, trials: Column, prior: Column, min_count: int) -> Column:
    """The posterior mean alone: (p*max(N_min - N, 0) + n) / max(N, N_min)."""
    alpha, beta = posterior(successes, trials, prior, min_count)
    return statistic("mean", alpha, beta)


def target_counts(df: DataFrame, keys: Sequence[str], target: str, by: Sequence[str] = ()) -> DataFrame:
    """(key_column, category, *by, successes, trials) for every key in one scan and one shuffle.

    ``successes`` sums the target and ``trials`` counts its non-NULL values.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).cast("long").alias("category")) for k in keys])
    )
    exploded = df.select(*by, pairs.alias("_kc"), F.col(target).alias("_y")).select(*by, "_kc.*", "_y")
    return exploded.groupBy("key_column", "category", *by).agg(
        F.sum("_y").cast("long").alias("successes"), F.count("_y").alias("trials")
    )


class BetaEncoderModel:
    """Fitted encoder state: a prior and a counts table per key."""

    def __init__(
        self,
        counts: DataFrame,
        prior: float,
        keys: Sequence[str],
        min_count: int = 1,
        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        key_rows: dict[str, int] | None = None,
    ):
        self.counts = counts
        self.prior = float(prior)
        self.keys = list(keys)
        self.min_count = min_count
        self.max_broadcast_rows = max_broadcast_rows
        self._key_rows = key_rows

    # ---- state ---------------------------------------------------------------
    def state(self) -> DataFrame:
        """The saved form: (key_column, category, successes, trials, prior)."""
        return self.counts.select("key_column", "category", "successes", "trials").withColumn(
            "prior", F.lit(self.prior)
        )

    def save(self, path: str) -> None:
        self.state().write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, min_count: int = 1) -> "BetaEncoderModel":
        state = spark.read.schema(COUNTS_SCHEMA).parquet(path)
        head = state.select("prior").limit(1).collect()
        keys = [r.key_column for r in state.select("key_column").distinct().collect()]
        prior = head[0].prior if head else float("nan")
        return cls(state.drop("prior"), prior, sorted(keys), min_count)

    def key_rows(self) -> dict[str, int]:
        """Categories per key, measured once (drives the broadcast decision)."""
        if self._key_rows is None:
            rows = self.counts.groupBy("key_column").count().collect()
            self._key_rows = {r["key_column"]: r["count"] for r in rows}
        return self._key_rows

    @property
    def broadcastable(self) -> bool:
        return all(rows <= self.max_broadcast_rows for rows in self.key_rows().values())

    def lookup(self, key: str) -> Lookup:
        table = self.counts.where(F.col("key_column") == key).select(
            F.col("category").alias(key),
            F.col("successes").alias(f"_{key}_succ"),
            F.col("trials").alias(f"_{key}_trials"),
        )
        return Lookup(table, self.max_broadcast_rows, rows=self.key_rows().get(key, 0))

    # ---- transform -----------------------------------------------------------
    def attach(self, df: DataFrame, key: str) -> DataFrame:
        """Append ``_{key}_succ`` and ``_{key}_trials`` (the prior and 1 for unseen) and ``_{key}_seen``."""
        joined = self.lookup(key).join(df, on=key, how="left")
        p = F.lit(self.prior)
        return joined.withColumns(
            {
                f"_{key}_seen": F.col(f"_{key}_trials").isNotNull(),
                f"_{key}_succ": F.coalesce(F.col(f"_{key}_succ").cast("double"), p),
                f"_{key}_trials": F.coalesce(F.col(f"_{key}_trials").cast("double"), F.lit(1.0)),
            }
        )

    def attach_others(self, df: DataFrame, key: str, others: DataFrame, group_col: str) -> DataFrame:
        """Like :meth:`attach`, with the counts and the prior (``_prior``) of the other groups."""
        table = others.where(F.col("key_column") == key).select(
            F.col("category").alias(key), group_col, F.col("successes").alias(f"_{key}_succ"), F.col("trials").alias(f"_{key}_trials")
        )
        joined = Lookup(table, self.max_broadcast_rows).join(df, on=[key, group_col], how="left")
        seen = F.coalesce(F.col(f"_{key}_trials") > 0, F.lit(False))
        return joined.withColumns(
            {
                f"_{key}_succ": F.when(seen, F.col(f"_{key}_succ").cast("double")).otherwise(F.col("_prior")),
                f"_{key}_trials": F.when(seen, F.col(f"_{key}_trials").cast("double")).otherwise(F.lit(1.0)),
            }
        )

    def with_posterior(self, df: DataFrame, key: str, prior: Column | None = None) -> DataFrame:
        """Append ``_{key}_alpha``, ``_{key}_beta`` and their sum ``_{key}_s`` from the attached counts.

        Materialising them as columns keeps each statistic's expression small
        (the IEEE division refers to its operands several times).
        """
        prior = F.lit(self.prior) if prior is None else prior
        alpha, beta = posterior(F.col(f"_{key}_succ"), F.col(f"_{key}_trials"), prior, self.min_count)
        out = df.withColumns({f"_{key}_alpha": alpha, f"_{key}_beta": beta})
        return out.withColumn(f"_{key}_s", F.col(f"_{key}_alpha") + F.col(f"_{key}_beta"))

    def encode_columns(self, key: str, stats: Sequence[str]) -> dict[str, Column]:
        """Statistic columns of ``key``, referring to the columns of :meth:`with_posterior`."""
        a, b, s_ = F.col(f"_{key}_alpha"), F.col(f"_{key}_beta"), F.col(f"_{key}_s")
        return {f"{key}_{s}": statistic(s, a, b, s_) for s in stats}

    def transform(
        self,
        df: DataFrame,
        stats: Sequence[str] = STATISTICS,
        keys: Sequence[str] | None = None,
        impute: bool = True,
        fills: dict[str, float] | None = None,
    ) -> DataFrame:
        """Append ``{key}_{stat}`` for every key and statistic to every row of ``df``.

        With ``impute``, undefined values are replaced by the median of the
        column's defined values over the rows of ``df`` (repeats counted, +-inf
        included, midpoint for even counts); an all-undefined column stays NULL.
        ``fills`` gives those medians explicitly (for example, ones computed
        earlier over a whole table, when ``df`` is a stream).
        """
        stats = check_statistics(stats)
        keys = list(keys or self.keys)
        if fills is None:
            fills = self.imputation_medians(df, keys, stats) if impute else {}
        out = df
        new_cols: list[str] = []
        for key in keys:
            out = self.with_posterior(self.attach(out, key), key)
            enc = self.encode_columns(key, stats)
            out = out.withColumns(
                {c: F.coalesce(e, F.lit(fills[c])) if fills.get(c) is not None else e for c, e in enc.items()}
            )
            new_cols += list(enc)
        return out.select(*df.columns, *new_cols)

    def transform_fitted(self, df: DataFrame, target: str, group_col: str, stats: Sequence[str], fills: dict[str, float]) -> DataFrame:
        """Encode the very rows the model was fitted on, each from the rows of the other groups only.

        A row's own label, and those of its copies in the same group, thus never
        reach its features.  Counts per group are subtracted from the totals; a
        category seen in no other group counts as unseen, and with a single
        group nothing is known and the encodings are NULL.
        """
        own = materialize(target_counts(df, self.keys, target, by=[group_col]), "group_counts")
        same = Window.partitionBy("key_column", "category")
        others = own.withColumns({c: F.sum(c).over(same) - F.col(c) for c in ("successes", "trials")})
        groups = own.where(F.col("key_column") == self.keys[0]).groupBy(group_col).agg(F.sum("successes").alias("_wins"), F.sum("trials").alias("_trials"))
        total = groups.agg(F.sum("_wins").alias("wins"), F.sum("_trials").alias("trials")).first()
        priors = groups.select(group_col, div(F.lit(total["wins"]) - F.col("_wins"), F.lit(total["trials"]) - F.col("_trials")).alias("_prior"))
        out = Lookup(priors, self.max_broadcast_rows).join(df, on=group_col, how="left")
        new_cols: list[str] = []
        for key in self.keys:
            out = self.with_posterior(self.attach_others(out, key, others, group_col), key, F.col("_prior"))
            enc = self.encode_columns(key, stats)
            out = out.withColumns({c: F.coalesce(e, F.lit(fills[c])) if fills.get(c) is not None else e for c, e in enc.items()})
            new_cols += list(enc)
        return out.select(*df.columns, *new_cols)

    def imputation_medians(self, df: DataFrame, keys: Sequence[str], stats: Sequence[str]) -> dict[str, float]:
        """Per output column, the median of its defined values over the rows of ``df``.

        Only ``mode`` and ``kurtosis`` can be undefined: s = max(N, N_min) >= 1
        keeps every other denominator away from zero, and skewness is 0/0 only
        when alpha = beta = 0, which s >= 1 rules out.  Every statistic is a
        function of the category, so the row-weighted median is taken over one
        row per (key, category) of ``df`` weighted by its row count.  All keys
        share one scan of ``df`` and one partially aggregated shuffle.
        """
        wanted = [s for s in stats if s in UNDEFINABLE]
        if not wanted:
            return {}
        freq = target_counts(df.withColumn("_one", F.lit(1)), keys, "_one").select(
            "key_column", "category", F.col("trials").alias("_w")
        )
        counts = self.counts.select(
            "key_column", "category", F.col("successes").alias("_succ"), F.col("trials").alias("_trials")
        )
        table = freq.join(counts, on=["key_column", "category"], how="left")
        alpha, beta = posterior(
            F.coalesce(F.col("_succ").cast("double"), F.lit(self.prior)),
            F.coalesce(F.col("_trials").cast("double"), F.lit(1.0)),
            F.lit(self.prior),
            self.min_count,
        )
        table = table.withColumns({"_a": alpha, "_b": beta}).withColumn("_s", F.col("_a") + F.col("_b"))
        table = table.withColumns({s: statistic(s, F.col("_a"), F.col("_b"), F.col("_s")) for s in wanted})
        rows = table.groupBy("key_column").agg(
            *[F.percentile(F.col(s), 0.5, F.col("_w")).alias(s) for s in wanted]
        ).collect()
        return {f"{r['key_column']}_{s}": r[s] for r in rows for s in wanted}


def collect_scalars(parts: Sequence[DataFrame]) -> dict[str, float]:
    """Collect several one-row frames of double columns as one {column: value} dict, in one job."""
    flat = None
    for part in parts:
        pairs = F.explode(
            F.map_from_arrays(
                F.array(*[F.lit(c) for c in part.columns]), F.array(*[F.col(c).cast("double") for c in part.columns])
            )
        )
        rows = part.select(pairs.alias("name", "value"))
        flat = rows if flat is None else flat.unionByName(rows)
    return {r["name"]: r["value"] for r in flat.collect()} if flat is not None else {}


class BetaTargetEncoder:
    """Estimator: ``BetaTargetEncoder(keys, target, min_count).fit(df)`` gives a :class:`BetaEncoderModel`.

    NULL keys and targets should be filled before fitting; the prior is the
    target's mean over the fitted rows.
    """

    def __init__(self, keys: Sequence[str], target: str, min_count: int = 1,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS):
        if not keys:
            raise ValueError("at least one key is needed")
        self.keys = list(keys)
        self.target = target
        self.min_count = min_count
        self.max_broadcast_rows = max_broadcast_rows

    def fit(self, df: DataFrame) -> BetaEncoderModel:
        counts = target_counts(df, self.keys, self.target).persist(StorageLevel.MEMORY_AND_DISK)
        # one small job over the counts table: categories per key, and the prior
        # from the first key's counts (its trials add up to the fitted rows)
        rows = counts.groupBy("key_column").agg(
            F.count(F.lit(1)).alias("categories"),
            F.sum("successes").alias("n"),
            F.sum("trials").alias("N"),
        ).collect()
        by_key = {r["key_column"]: r for r in rows}
        first = by_key.get(self.keys[0])
        prior = (first["n"] / first["N"]) if first is not None and first["N"] else float("nan")
        key_rows = {k: r["categories"] for k, r in by_key.items()}
        return BetaEncoderModel(counts, prior, self.keys, self.min_count, self.max_broadcast_rows, key_rows)


def impute_median(
    df: DataFrame,
    cols: Sequence[str],
    per: Sequence[str] | None = None,
    stat_cols: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Replace NULLs in ``cols`` with the median of the column's values over the rows of ``df``.

    The median counts every row (so repeated rows and large categories weigh
    more) and interpolates the two middle values for even counts.  When the
    columns are functions of a category key (``stat_cols`` maps each key in
    ``per`` to its columns), the median is computed from one row per category
    weighted by its row count, so only a small table is aggregated.
    """
    cols = list(cols)
    if not cols:
        return df
    if per and stat_cols:
        parts = []
        for key in per:
            kc = stat_cols[key]
            weighted = df.groupBy(key, *kc).agg(F.count(F.lit(1)).alias("_w"))
            parts.append(weighted.agg(*[F.percentile(F.col(c), 0.5, F.col("_w")).alias(c) for c in kc]))
    else:
        parts = [df.agg(*[F.percentile(F.col(c), 0.5).alias(c) for c in cols])]
    medians = collect_scalars(parts)
    fills = {c: F.coalesce(F.col(c), F.lit(medians[c])) for c in cols if medians.get(c) is not None}
    return df.withColumns(fills) if fills else df
