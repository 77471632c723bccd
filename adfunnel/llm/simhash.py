"""SimHash fingerprints of texts, and groups of texts whose fingerprints nearly agree.

Two fingerprints are linked when they differ in few bits.  Candidates come from
the pigeonring principle: cut the 64 bits into segments on a ring; if two
fingerprints differ in at most ``d`` bits, some segment starts a chain whose first
``l`` segments together differ in at most ``l * d / segments`` bits, for every
``l``.  While that budget is below one bit the chain must agree exactly, so those
segments serve as a join key; the longer chains prune the pairs that meet.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from adfunnel.llm.components import connected_components
from adfunnel.session import materialize

BITS = 64
HASH_SEED = 42
# Shingle hashes whose bits are counted at once: bounds the memory of very long texts.
HASH_BLOCK = 1 << 15
# Fingerprints that share a key are compared pair by pair up to this many.
PAIRED_BUCKET = 64


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, repeated shingles count
    each time, and a text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = list(zip(starts, ends[shingle - 1 :])) or [(0, len(joined))]
    ones = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(spans), HASH_BLOCK):
        block = spans[k : k + HASH_BLOCK]
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in block), dtype=">u8", count=len(block))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(spans))
    return int(bits.view(">i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The texts' fingerprints, computed batch by batch."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def _segments(count: int) -> list[int]:
    """Bit masks of ``count`` neighbouring segments that cover the fingerprint, as signed numbers."""
    edges = [BITS * i // count for i in range(count + 1)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _chain(masks: list[int], start: int, length: int) -> int:
    return _signed(sum(masks[(start + k) % len(masks)] for k in range(length)))


def _pairs_within(keyed: DataFrame, masks: list[int], exact: int, max_bits: int) -> DataFrame:
    """Linked pairs among the rows that share a key, pruned chain by chain."""
    a, b = keyed.alias("a"), keyed.alias("b")
    met = a.join(b, (F.col("a.chain") == F.col("b.chain")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.fp") < F.col("b.fp")))
    differing = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    for length in range(exact + 1, len(masks) + 1):
        chains = F.array(*[F.lit(_chain(masks, i, length)) for i in range(len(masks))])
        budget = length * max_bits // len(masks)
        met = met.where(F.bit_count(differing.bitwiseAND(F.get(chains, F.col("a.chain")))) <= budget)
    return met.select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))


def _stars_within(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect crowded fingerprints as their pairs would, one per fingerprint and near point.

    Two fingerprints are at most ``d`` bits apart exactly when a point lies within
    ``d // 2`` bits of one and ``d - d // 2`` of the other.  All fingerprints around a
    point are linked to one that is in the inner distance, never to each other.
    """
    inner, outer = max_bits // 2, max_bits - max_bits // 2
    flips = [(_signed(sum(1 << b for b in bits)), n <= inner) for n in range(outer + 1) for bits in combinations(range(BITS), n)]
    near = F.explode(F.array(*[F.struct(F.lit(m).alias("flip"), F.lit(i).alias("inner")) for m, i in flips]))
    around = fps.select("fp", near.alias("n")).select("fp", F.col("fp").bitwiseXOR(F.col("n.flip")).alias("point"), "n.inner")
    centre = around.groupBy("point").agg(F.min(F.when(F.col("inner"), F.col("fp"))).alias("centre"), F.count("*").alias("size"))
    met = around.join(centre.where("size > 1 and centre is not null"), "point").where("fp != centre")
    return met.select(F.col("fp").alias("a"), F.col("centre").alias("b")).distinct()


def near_links(fps: DataFrame, max_bits: int = 2, segments: int | None = None, paired_bucket: int = PAIRED_BUCKET) -> DataFrame:
    """Links (a, b) that join all fingerprints at most ``max_bits`` apart; ``fps`` holds distinct ``fp``.

    Pairs are compared under each key with few fingerprints.  Under the others they
    would grow with the square of the crowd, so there a linear set of true links
    with the same components is given instead.
    """
    if not 1 <= max_bits <= 4:
        raise ValueError("max_bits must be 1 to 4")
    segments = segments or 2 * max_bits + 1
    masks = _segments(segments)
    exact = (segments - 1) // max_bits  # the longest chain whose budget is below one bit
    if not exact:
        raise ValueError("segments must exceed max_bits")
    keys = F.array(*[F.col("fp").bitwiseAND(F.lit(_chain(masks, i, exact))) for i in range(segments)])
    keyed = fps.select("fp", F.posexplode(keys).alias("chain", "key"))
    sizes = keyed.groupBy("chain", "key").agg(F.count("*").alias("size")).where("size > 1")
    keyed = materialize(keyed.join(sizes, ["chain", "key"]), "fingerprint_keys")
    crowd = keyed.where(F.col("size") > paired_bucket).select("fp").distinct()
    return _pairs_within(keyed.where(F.col("size") <= paired_bucket), masks, exact, max_bits).union(_stars_within(crowd, max_bits))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                          max_bits: int = 2) -> DataFrame:
    """(id, fp, component_id) per row: the fingerprint, and the smallest id reachable over links.

    Texts that are NULL or hold no words have fingerprint 0 and are linked like any
    other.  Repeated rows give repeated results.  A row with a NULL id is linked too;
    its component is NULL only if no linked row has an id.
    """
    marked = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fp")), "fingerprints")
    fps = materialize(marked.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct_fingerprints")
    groups = connected_components(near_links(fps.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    placed = fps.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    firsts = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(placed.join(firsts, "component").select("fp", "component_id"), "fp").select("id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """The documents with the smallest id of each near-duplicate group, all columns as they were.

    Rows with a NULL id stay: nothing could name the document they repeat.  Of
    rows that repeat an id one stays.
    """
    key = F.col(id_col)
    named = docs.where(key.isNotNull())
    groups = materialize(near_duplicate_groups(named, id_col, text_col, shingle, max_bits), "near_duplicates")
    ids = groups.groupBy("id").agg(F.count("*").alias("rows"), F.min("component_id").alias("first"))
    gone = ids.where("id != first").select("id")
    again = ids.where("id = first and rows > 1").select("id")
    kept = docs.join(gone, key == gone["id"], "left_anti")
    if again.isEmpty():
        return kept
    once = kept.join(again, key == again["id"], "left_semi").dropDuplicates([id_col])
    return kept.join(again, key == again["id"], "left_anti").union(once)
