"""Order statistics that stay balanced when one key holds a large share of the rows.

A window partitioned by a key sends each whole group to one task.  These
operators instead range-partition the distinct (key, value) counts, so a hot
key is spread over many tasks, and stitch the partitions together with a small
table of per-block offsets: a distributed prefix sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.session import checkpoint_root

_PID = "_block_pid"


def _n_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_running_counts(
    counted: DataFrame, keys: Sequence[str], order: str, count_col: str, partitions: int | None = None
) -> DataFrame:
    """Cumulative counts along ``order`` within each key, computed without a per-key task.

    ``counted`` holds one row per (keys, order value) with a count (other
    columns are carried along).  The result adds ``cum`` (count of rows with an order value up to and including this
    one) and ``total`` (the key's total count).  The intermediate blocks are
    checkpointed so that both uses see the same range partitioning.
    """
    keys = list(keys)
    n = _n_partitions(counted, partitions)
    checkpoint_root(counted.sparkSession)
    ranged = counted.repartitionByRange(n, *keys, order).withColumn(_PID, F.spark_partition_id())
    block = Window.partitionBy(_PID, *keys)
    running = (
        ranged.withColumn(
            "_run", F.sum(count_col).over(block.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
        )
        .withColumn("_block", F.sum(count_col).over(block))
        .checkpoint(eager=True)
    )
    blocks = running.groupBy(_PID, *keys).agg(F.first("_block").alias("_block"))
    per_key = Window.partitionBy(*keys)
    offsets = blocks.select(
        _PID,
        *keys,
        F.coalesce(
            F.sum("_block").over(per_key.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_block").over(per_key).alias("total"),
    )
    return running.join(offsets, on=[_PID, *keys]).select(
        *counted.columns, (F.col("_offset") + F.col("_run")).alias("cum"), "total"
    )


def ranked_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median",
                  partitions: int | None = None) -> DataFrame:
    """Exact median of ``value`` per key: the middle value, or the midpoint of the two middle values.

    NULL values are ignored.  Work per task is bounded by the size of a range
    partition, not by the largest group, so a key holding a third of all rows
    does not land in a single task.
    """
    keys = list(keys)
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = ordered_running_counts(counted, keys, value, "_c", partitions)
    lo_rank = F.floor((F.col("total") + 1) / 2)
    hi_rank = F.floor(F.col("total") / 2) + 1
    prev = F.col("cum") - F.col("_c")

    def covers(rank: Column) -> Column:
        return (prev < rank) & (rank <= F.col("cum"))

    hit = ranked.where(covers(lo_rank) | covers(hi_rank))
    return hit.groupBy(*keys).agg(
        ((F.max(F.when(covers(lo_rank), F.col(value))) + F.max(F.when(covers(hi_rank), F.col(value)))) / 2).alias(out)
    )


def ordered_prefix(
    df: DataFrame, order: str | Sequence[str], sum_cols: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Global running sums of ``sum_cols`` along ``order`` (rows with equal ``order`` must be pre-grouped).

    ``order`` is a column or a list of columns, compared lexicographically.

    Adds ``{c}_before`` (sum over strictly smaller order values) for each column.
    Balanced: range partitions are summed independently, then offset by the sums
    of the earlier partitions, a table with one row per partition.
    """
    n = _n_partitions(df, partitions)
    checkpoint_root(df.sparkSession)
    order_cols = [order] if isinstance(order, str) else list(order)
    ranged = df.repartitionByRange(n, *order_cols).withColumn(_PID, F.spark_partition_id())
    part = Window.partitionBy(_PID)
    running = ranged.select(
        "*",
        *[
            F.coalesce(F.sum(c).over(part.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
                f"_{c}_run"
            )
            for c in sum_cols
        ],
    ).checkpoint(eager=True)
    totals = running.groupBy(_PID).agg(*[F.sum(c).alias(f"_{c}_tot") for c in sum_cols])
    order_pid = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID, *[F.coalesce(F.sum(f"_{c}_tot").over(order_pid), F.lit(0)).alias(f"_{c}_off") for c in sum_cols]
    )
    # one row per partition: bounded by the partition count, so broadcast is safe
    joined = running.join(F.broadcast(offsets), on=_PID)
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_{c}_off") + F.col(f"_{c}_run")).alias(f"{c}_before") for c in sum_cols],
    )
