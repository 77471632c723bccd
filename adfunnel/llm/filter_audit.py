"""Show how text filters interact: what each removes, repeats or alone would catch, in every order.

Whether a text is a copy depends on the other documents, the other four filters on the
text alone.  Copies are found by a left-semi join with the first document of each text;
their ids are united with the failures of the other filters, so every document ends up
with one set of failed filters.  Counts per set are all that the orders need.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.session import materialize

# Filters by letter: too short, repeats words, shouts, holds symbols, copy of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"

# Repeated hashes are broadcast up to this many rows of two numbers, about 60 MB.
BROADCAST_HASHES = 1_000_000
# Copies of one text that a task compares; larger groups are dealt over several.
GROUP_ROWS = 5_000


def failed_filters(text: str | None) -> int:
    """Bits of the filters A to D that a text fails; NULL counts as an empty text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    bits = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * (len(data) - len(data.translate(None, CAPITALS))) > MAX_CAPITALS_PERCENT * len(text),
        len(data) != len(data.translate(None, SYMBOLS)),
    )
    return sum(bit << i for i, bit in enumerate(bits))


@F.pandas_udf(T.IntegerType())
def _failed_filters(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.map(failed_filters).astype("int32")


def later_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id) of every document whose exact text also stands under a smaller id; NULL counts as an empty text.

    Only texts whose hash occurs twice take part in the join, and a large group
    of copies is dealt over several tasks.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where("id is not null")
    texts = texts.withColumn("hash", F.xxhash64("text"))
    repeated = materialize(texts.groupBy("hash").agg(F.count("*").alias("copies")).where("copies > 1"), "repeated_hashes")
    small = repeated.count() <= BROADCAST_HASHES
    suspects = texts.join(F.broadcast(repeated) if small else repeated, "hash").withColumn("tasks", F.ceil(F.col("copies") / GROUP_ROWS))
    firsts = suspects.groupBy(F.col("hash").alias("first_hash"), F.col("text").alias("first_text")).agg(F.min("id").alias("first_id"), F.max("tasks").alias("tasks"))
    firsts = firsts.select("first_hash", "first_text", "first_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("first_task"))
    dealt = suspects.withColumn("task", F.pmod(F.xxhash64("id"), "tasks"))
    same = (F.col("hash") == F.col("first_hash")) & (F.col("task") == F.col("first_task")) & (F.col("text") == F.col("first_text"))
    return dealt.join(firsts, same & (F.col("first_id") < F.col("id")), "left_semi").select("id")


def _steps() -> str:
    """Every step of every order of the filters, with the bits of its filter and of the earlier ones, as JSON."""
    steps = []
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for step, letter in enumerate(order, 1):
            own = 1 << FILTERS.index(letter)
            steps.append({"filter_order": order, "step": step, "own": own, "before": before})
            before |= own
    return json.dumps(steps)


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang",
                  good_col: str = "quality", bad_col: str = "toxic") -> DataFrame:
    """One row per part, order of the filters and step, with the documents that the step's filter removes, and why.

    ``kept``: documents left after the step; ``removed``: taken by it;
    ``redundant``: failing its filter, but taken earlier; ``unique_fails``: failing
    no other filter; ``good_lost`` and ``toxic_lost``: removed ones with that label 1;
    ``shapley``: what its filter removes, summed over all orders.

    A NULL part is the part ``""``.  Documents without an id are left out, and
    documents that share an id count as one, which fails what any of them fails.
    Labels without a document, and labels other than 1, change nothing.  No
    documents give no rows.
    """
    none = F.lit(0)
    own = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), _failed_filters(text_col).alias("failed"), none.alias("good"), none.alias("bad"))
    unknown = F.lit(None).cast("string").alias("part")
    copies = later_copies(docs, id_col, text_col).select("id", unknown, F.lit(COPY).alias("failed"), none.alias("good"), none.alias("bad"))
    marks = labels.select(F.col(id_col).alias("id"), unknown, none.alias("failed"),
                          *[F.coalesce((F.col(c) == 1).cast("int"), none).alias(name) for c, name in ((good_col, "good"), (bad_col, "bad"))])
    each = own.union(copies).union(marks).groupBy("id").agg(
        F.min("part").alias("part"), F.bit_or("failed").alias("failed"), F.max("good").alias("good"), F.max("bad").alias("bad"))
    sets = each.where("part is not null").groupBy("part", "failed").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("bad").alias("bad"))

    steps = F.from_json(F.lit(_steps()), "array<struct<filter_order: string, step: int, own: int, before: int>>")
    rows = sets.select("*", F.inline(steps))
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(condition: F.Column, value: str | F.Column = "n") -> F.Column:
        return F.sum(F.when(condition, value if isinstance(value, F.Column) else F.col(value)).otherwise(0)).cast("long")

    share = F.expr(f"n * {len(list(permutations(FILTERS)))} div bit_count(failed)")
    return rows.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "bad").alias("toxic_lost"), total(fails, share).alias("shapley"))
