"""Choose encoding settings by how well smoothed category rates predict later rows.

A category's rows share one prediction, so its loss follows from how many of them
have the label.  All losses are sums over per-category counts: one partially
aggregated pass over the rows, whatever is compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions import clip_probability
from adfunnel.operators.beta import target_counts
from adfunnel.session import materialize

ROWS_AT_ONCE = 500_000  # of a task, and about as many sums in a bucket


def smoothed(successes: Column, trials: Column, prior: Column, min_count: Column) -> Column:
    """A category's rate after topping it up to ``min_count`` rows at the prior rate; the prior itself for an unseen one."""
    n = F.when(trials > 0, successes.cast("double")).otherwise(prior)
    big_n = F.when(trials > 0, trials.cast("double")).otherwise(1.0)
    return (prior * F.greatest(min_count - big_n, F.lit(0.0)) + n) / F.greatest(big_n, min_count)


def group_loss(rows: Column, successes: Column, q: Column) -> Column:
    """Summed log loss of predicting ``q`` for ``rows`` rows of which ``successes`` have the label."""
    return -(successes * F.log(q) + (rows - successes) * F.log(F.lit(1.0) - q))


def min_count_losses(df: DataFrame, keys: Sequence[str], target: str, day: str, min_counts: Sequence[int]) -> DataFrame:
    """(key_column, min_count, rows, log_loss, chosen): each day's rows predicted from the days before it.

    Rows of the first day have nothing to be predicted from and are left out.
    ``chosen`` marks each key's lowest loss, rounded to 9 decimals, and of equal ones the smallest count.
    """
    daily = target_counts(df, keys, target, by=[day])
    past = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    # a few rows, one per day
    days = df.groupBy(day).agg(F.sum(target).alias("_y"), F.count(target).alias("_n"))
    priors = days.select(day, (F.sum("_y").over(past) / F.sum("_n").over(past)).alias("prior")).where("prior is not null")
    earlier = Window.partitionBy("key_column", "category").orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    known = daily.select("*", F.sum("successes").over(earlier).alias("wins"), F.sum("trials").over(earlier).alias("seen"))
    each = known.join(F.broadcast(priors), day).withColumn("min_count", F.explode(F.array(*map(F.lit, min_counts))))
    each = each.withColumn("q", smoothed(F.col("wins"), F.col("seen"), F.col("prior"), F.col("min_count").cast("double")))
    losses = each.groupBy("key_column", "min_count").agg(
        F.sum("trials").alias("rows"), (F.sum(group_loss(F.col("trials"), F.col("successes"), clip_probability("q"))) / F.sum("trials")).alias("log_loss"))
    best = F.first("min_count").over(Window.partitionBy("key_column").orderBy(F.round("log_loss", 9), "min_count"))
    return losses.withColumn("chosen", best == F.col("min_count"))


def pair_counts(rows: DataFrame, candidates: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """(a, b, value_a, value_b, counts) summed per pair of values of the columns at places ``a <= b``.

    A row belongs to a category of every pair, hundreds in all.  So each task sums
    ``ROWS_AT_ONCE`` rows at a time, pair by pair.  The sums travel as arrays, each
    with those of one pair whose values fall into the same of several buckets.
    """
    columns = ["value_a", "value_b", *counts]
    buckets = 1 + rows.count() // ROWS_AT_ONCE

    def summed(table: pa.Table) -> pa.Table:
        found = table.group_by(columns[:2], use_threads=False).aggregate([(c, "sum") for c in counts])
        return found.select([*columns[:2], *[f"{c}_sum" for c in counts]]).rename_columns(columns).combine_chunks()

    def count(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for a, b in combinations_with_replacement(range(len(candidates)), 2):
            found = summed(pa.table([table[a], table[b], *[table[c] for c in counts]], columns))
            first, second = (pc.fill_null(found[c], 0).to_numpy().astype(np.uint64) for c in columns[:2])
            mixed = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xC2B2AE3D27D4EB4F)
            bucket = (mixed >> np.uint64(33)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            ends = pa.array(np.searchsorted(bucket[order], np.arange(buckets + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, c.combine_chunks()) for c in found.take(order).columns]
            places = [pa.array(np.full(buckets, i, np.int32)) for i in (a, b)]
            yield pa.RecordBatch.from_arrays([*places, pa.array(np.arange(buckets, dtype=np.int32)), *lists], ["a", "b", "bucket", *columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= ROWS_AT_ONCE:
                yield from count(pa.Table.from_batches(waiting))
                waiting = []
        if waiting:
            yield from count(pa.Table.from_batches(waiting))

    def merge(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        found = summed(pa.table([pa.chunked_array([part.flatten() for part in blocks[c].chunks]) for c in columns], columns))
        places = [pa.array(np.full(len(found), i.as_py(), np.int32)) for i in key[:2]]
        return pa.table([*places, *found.columns], ["a", "b", *columns])

    values = [F.col(c).cast("long").alias(f"_{i}") for i, c in enumerate(candidates)]
    spread = rows.select(*values, *counts).repartition(rows.sparkSession.sparkContext.defaultParallelism)
    blocks = spread.mapInArrow(run, "a int, b int, bucket int, " + ", ".join(f"{c} array<long>" for c in columns))
    return blocks.groupBy("a", "b", "bucket").applyInArrow(merge, "a int, b int, " + ", ".join(f"{c} long" for c in columns))


def cross_losses(df: DataFrame, candidates: Sequence[str], target: str, held_out: Column, min_count: int) -> DataFrame:
    """(col_a, col_b, categories, log_loss, log_loss_a, log_loss_b) for every pair of candidate columns.

    Rates are fitted on the rows that aren't held out, and losses are means over
    the held-out ones.  The single columns are pairs with themselves.
    """
    y, one = F.col(target).cast("long"), F.lit(1).cast("long")
    sides = {"wins": (y, ~held_out), "seen": (one, ~held_out), "y": (y, held_out), "rows": (one, held_out)}
    marked = df.select(*candidates, *[F.when(where, value).otherwise(0).alias(c) for c, (value, where) in sides.items()])
    counts = pair_counts(marked, candidates, list(sides))
    prior = F.lit(df.where(~held_out).agg(F.avg(target)).first()[0]).cast("double")
    rated = counts.withColumn("q", smoothed(F.col("wins"), F.col("seen"), prior, F.lit(float(min_count))))
    losses = rated.groupBy("a", "b").agg(F.count_if(F.col("seen") > 0).alias("categories"), (F.sum(group_loss(F.col("rows"), F.col("y"), clip_probability("q"))) / F.sum("rows")).alias("log_loss"))
    losses = materialize(losses, "cross_losses")
    # a row per candidate
    single = losses.where("a = b")
    alone = {side: F.broadcast(single.select(F.col("a").alias(side), F.col("log_loss").alias(f"log_loss_{side}"))) for side in "ab"}
    names = F.array(*map(F.lit, candidates))
    return losses.where("a < b").join(alone["a"], "a").join(alone["b"], "b").select(
        F.get(names, "a").alias("col_a"), F.get(names, "b").alias("col_b"), "categories", "log_loss", "log_loss_a", "log_loss_b")
