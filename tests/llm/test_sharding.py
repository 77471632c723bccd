"""Shards: nearly equal bytes, gapless slots and neighbouring copies, also with a text that fills a third of the table."""

import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from adfunnel.llm.sharding import deal_into_shards, splitters


def _check(docs, shards):
    want = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    rows = deal_into_shards(docs, shards).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    assert sorted(r.id for r in rows) == sorted(want)
    for r in rows:
        assert (r.size, r.text_crc32) == (len(want[r.id]) + 1, zlib.crc32(want[r.id]))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    total, longest = sum(sizes.values()), max(len(t) + 1 for t in want.values())
    assert set(sizes) <= set(range(shards))
    assert all(abs(sizes[s] - total / shards) <= longest for s in range(shards))
    return rows, want


def test_shards_are_balanced(spark):
    length = F.when(F.col("id") == 77, 30_000).otherwise(F.pmod(F.xxhash64("id"), F.lit(900))).cast("int")
    text = F.when(F.col("id") % 3 == 0, F.repeat(F.lit("copy "), 50)).when(F.col("id") % 50 == 1, None).otherwise(F.repeat(F.chr(F.lit(65) + F.col("id") % 26), length))
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("x").alias("size"), F.lit(1).alias("shard")).repartition(7)
    _check(docs, 8)


def test_copies_share_a_shard(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 1000).alias("text"))
    rows, want = _check(docs, 4)
    homes = defaultdict(set)
    for r in rows:
        homes[want[r.id]].add(r.shard)
    assert sum(len(h) > 1 for h in homes.values()) <= 3


def test_few_and_no_documents(spark):
    one = spark.createDataFrame([(5, None)], "doc_id long, text string")
    row = deal_into_shards(one, 8).first()
    assert (row.size, row.text_crc32, row.slot) == (1, 0, 0)
    assert deal_into_shards(one.limit(0), 8).count() == 0
    twice = deal_into_shards(one.union(one), 2).collect()
    assert sorted((r.shard, r.slot) for r in twice) == [(0, 0), (1, 0)]


def test_splitters_divide_the_weight():
    keys, weights = np.array([5, 1, 3, 9]), np.array([1.0, 1.0, 1.0, 3.0])
    assert splitters(keys, weights, 2).tolist() == [5]
    assert splitters(np.array([7, 7, 7]), np.ones(3), 3).tolist() == [7]
    assert splitters(keys[:0], weights[:0], 4).tolist() == []
