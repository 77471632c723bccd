"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.session import materialize


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on the smallest node it knows."""
    both = links.union(links.select("v", "u"))
    low = _smallest_neighbour(both).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    low = _smallest_neighbour(links)
    moved = links.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(low.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, whose two columns hold node numbers.

    ``component`` is the smallest node that can be reached.  Links may repeat and
    may point either way; loops and links with a NULL end are ignored; a table
    without links gives an empty result.  Large-star and small-star steps take
    turns until every component is one star around its smallest node.  A node with
    very many neighbours is summed up by a partial aggregate and met again by a
    join, so no task has to hold its neighbourhood.  Each turn is written to the
    shared work folder, so a lost executor costs a re-read.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    turn = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull() & (a != b))
    turn = materialize(turn.distinct(), "links")
    before = None
    while True:
        now = turn.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % F.lit(1 << 31))).first()
        if now == before or not now[0]:
            break
        before = now
        turn = materialize(_small_star(_large_star(turn)), "links")
    centres = turn.select("v").distinct()
    return turn.select(F.col("u").alias("node"), F.col("v").alias("component")).union(centres.select("v", "v"))
