"""What was known about a row's categories before its own day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.operators.beta import target_counts
from adfunnel.operators.joins import DEFAULT_BROADCAST_ROWS, Lookup
from adfunnel.operators.rows import stack
from adfunnel.session import materialize


def category_history(labelled: DataFrame, rows: DataFrame, keys: Sequence[str], target: str, day: str, days: int = 7,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Append ``{key}_week_rows``, ``{key}_week_rate`` and ``{key}_gap`` to ``rows``, from earlier labelled days only.

    They are the labelled rows of the key's value in the last ``days`` days, the
    mean of their target, and the days since the value last occurred; rate and gap
    are NULL where no such row exists.  Labelled rows are counted per value and day
    first, so a window over a value's days stays short however many rows it has.
    """
    wanted = rows.select(day, *keys).withColumn(target, F.lit(None).cast("int"))  # counts as no trial
    daily = target_counts(stack(labelled.select(day, *keys, target), wanted), keys, target, by=[day])
    earlier = Window.partitionBy("key_column", "category").orderBy(day)
    week = earlier.rangeBetween(-days, -1)
    trials = F.coalesce(F.sum("trials").over(week), F.lit(0))
    last = F.max(F.when(F.col("trials") > 0, F.col(day))).over(earlier.rangeBetween(Window.unboundedPreceding, -1))
    history = daily.select(
        "key_column", "category", day, trials.alias("week_rows"),
        F.when(trials > 0, F.sum("successes").over(week) / trials).alias("week_rate"), (F.col(day) - last).cast("int").alias("gap"))
    history = materialize(history, "category_history")
    sizes = {r["key_column"]: r["count"] for r in history.groupBy("key_column").count().collect()}
    out = rows
    for key in keys:
        own = history.where(F.col("key_column") == key).select(
            F.col("category").alias(key), day, *[F.col(c).alias(f"{key}_{c}") for c in ("week_rows", "week_rate", "gap")])
        out = Lookup(own, max_broadcast_rows, rows=sizes.get(key, 0)).join(out, on=[key, day])
    return out.select(*rows.columns, *[f"{key}_{c}" for key in keys for c in ("week_rows", "week_rate", "gap")])
