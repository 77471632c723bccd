"""Deal documents into shards of nearly equal size, with copies side by side.

Documents are ordered by a hash of their text.  A sample in which long documents are
likelier gives the quantiles at which that order is cut into ranges of about equal
size.  A range that turns out overfull, for instance because one text has very many
copies, is subdivided by a hash of the ids.  Each range is then summed up by itself, and
the sums of the ranges before it tell where in the whole its documents lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.session import materialize

# Documents to a range; there are at least so many ranges a shard, and at most so many ranges in all.
RANGE_ROWS = 100_000
RANGES_PER_SHARD = 16
MOST_RANGES = 20_000
# Sampled keys to a range, which reach the driver as two numbers each.
SAMPLES_PER_RANGE = 30
# A range is subdivided above this multiple of the usual rows or bytes.
OVERFULL = 1.5


def splitters(keys: np.ndarray, weights: np.ndarray, ranges: int) -> np.ndarray:
    """The keys at which a weighted sample divides into ``ranges`` parts of equal weight; fewer if keys repeat."""
    if not len(keys):
        return keys
    order = np.argsort(keys, kind="stable")
    reached = np.cumsum(weights[order])
    at = np.searchsorted(reached, reached[-1:] * np.arange(1, ranges) / ranges)
    return np.unique(keys[order][np.minimum(at, len(keys) - 1)])


def deal_into_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row of ``docs``; slots number a shard's documents from 0 without gaps.

    ``size`` is the text's UTF-8 bytes plus 1, and NULL counts as an empty text.
    A shard's size differs from the average by one document at most.  Join the
    result to the documents on their id to write the shards.  Rows with a NULL
    id are dealt as any others, repeated rows get a slot each, and an empty table
    gives an empty result.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"))
    rows = materialize(rows, "document_sizes")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = min(max(shards * RANGES_PER_SHARD, count // RANGE_ROWS), MOST_RANGES)

    expected = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / max(total, 1))
    luck = F.pmod(F.xxhash64("id", "key", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.where(luck < expected).select("key", F.greatest(expected, F.lit(1.0)).alias("weight")).toPandas()
    cuts = splitters(sample["key"].to_numpy(), sample["weight"].to_numpy(), ranges)

    @F.pandas_udf("int")
    def range_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(np.searchsorted(cuts, keys.to_numpy(), side="right")).astype("int32")

    placed = materialize(rows.withColumn("range", range_of("key")), "document_ranges")
    fullness = F.greatest(F.count("*") * F.lit(ranges / max(count, 1)), F.sum("size") * F.lit(ranges / max(total, 1)))
    # tables with a row a range are small: their number is bounded above
    pieces = placed.groupBy("range").agg(F.when(fullness > OVERFULL, F.ceil(fullness)).otherwise(1).alias("pieces"))
    placed = placed.join(F.broadcast(pieces), "range").withColumn("piece", F.pmod(F.xxhash64("id"), "pieces"))

    part = ["range", "piece"]
    sizes = placed.groupBy(*part).agg(F.sum("size").alias("part_size"))
    earlier = Window.orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*part, F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy(*part).orderBy("key", "id")
    middle = F.col("start") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    number = F.row_number().over(inside)
    dealt = placed.join(F.broadcast(starts), part).select(
        "*", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int").alias("shard"), number.alias("number"))
    dealt = materialize(dealt, "document_shards")

    counts = dealt.groupBy("shard", *part).agg(F.count("*").alias("docs"), F.min("number").alias("first"))
    before = Window.partitionBy("shard").orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", *part, (F.coalesce(F.sum("docs").over(before), F.lit(0)) - F.col("first")).alias("offset"))
    slots = dealt.join(F.broadcast(offsets), ["shard", *part])
    return slots.select("id", "size", "text_crc32", "shard", (F.col("number") + F.col("offset")).cast("long").alias("slot"))
