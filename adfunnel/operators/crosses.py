"""Crossed categories: text keys, dictionary fitting and encoding.

A crossed key joins the decimal text of two integer columns with ``@``
(``3@5``).  A dictionary maps key text to an integer code; keys it lacks get
-1.  Fitting a dictionary codes the distinct keys 0, 1, 2, ... in ascending
byte order of the key text, computed as a distributed rank (range partitions
plus per-partition offsets), never by collecting keys to the driver or a
single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions import cross_key
from adfunnel.operators.joins import DEFAULT_BROADCAST_ROWS, Lookup
from adfunnel.operators.ordered import ordered_prefix

MISSING_CODE = -1


def add_cross_keys(df: DataFrame, crosses: Mapping[str, Sequence[str]], suffix: str = "_key") -> DataFrame:
    """Append ``{name}{suffix}`` = crossed key text for each cross ``name -> columns``."""
    return df.withColumns({f"{name}{suffix}": cross_key(*cols) for name, cols in crosses.items()})


def dictionary_entries(dictionaries: DataFrame, name: str) -> DataFrame:
    """(cross_key, code) of one named dictionary from a (dictionary, cross_key, code) table."""
    return dictionaries.where(F.col("dictionary") == name).select("cross_key", "code")


def dictionary_lookup(entries: DataFrame, key_col: str, out: str,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> Lookup:
    """A measured lookup of (cross_key, code) entries, shaped for :func:`encode_cross`; reusable across frames."""
    return Lookup(entries.select(F.col("cross_key").alias(key_col), F.col("code").alias(f"_{out}_code")),
                  max_broadcast_rows)


def encode_cross(
    df: DataFrame,
    key_col: str,
    entries: DataFrame | Lookup,
    out: str,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Append ``out`` = the code of ``key_col`` in ``entries`` (cross_key, code), or -1 when absent.

    Keys match only as exactly equal text.  ``entries`` must hold a key at most
    once, so the row count is kept.  The dictionary side is broadcast only when
    its measured size allows; otherwise it is a shuffle join.  ``entries`` may
    be a :func:`dictionary_lookup` already measured for another frame.
    """
    lookup = entries if isinstance(entries, Lookup) else dictionary_lookup(entries, key_col, out, max_broadcast_rows)
    joined = lookup.join(df, on=key_col, how="left")
    return joined.withColumn(out, F.coalesce(F.col(f"_{out}_code"), F.lit(MISSING_CODE)).cast("long")).drop(
        f"_{out}_code"
    )


def fit_dictionary(keys: DataFrame, key_col: str = "cross_key") -> DataFrame:
    """(cross_key, code): every distinct key coded densely from 0 in ascending byte order."""
    distinct = keys.select(F.col(key_col).alias("cross_key")).where(F.col("cross_key").isNotNull()).distinct()
    ranked = ordered_prefix(distinct.withColumn("_one", F.lit(1).cast("long")), "cross_key", ["_one"])
    return ranked.select("cross_key", F.col("_one_before").cast("long").alias("code"))


def fit_dictionaries(df: DataFrame, crosses: Mapping[str, str]) -> DataFrame:
    """(dictionary, cross_key, code) for several key columns of ``df`` (``name -> key column``).

    All dictionaries are ranked in one pass: the rank is taken over
    (dictionary, key), then offset by the number of keys of earlier dictionaries.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(n).alias("dictionary"), F.col(c).alias("cross_key")) for n, c in crosses.items()])
    )
    distinct = df.select(pairs.alias("_p")).select("_p.*").where(F.col("cross_key").isNotNull()).distinct()
    ranked = ordered_prefix(distinct.withColumn("_one", F.lit(1).cast("long")), ["dictionary", "cross_key"], ["_one"])
    first = ranked.groupBy("dictionary").agg(F.min("_one_before").alias("_first"))
    # one row per dictionary: a handful of rows, always safe to broadcast
    return ranked.join(F.broadcast(first), on="dictionary").select(
        "dictionary", "cross_key", (F.col("_one_before") - F.col("_first")).cast("long").alias("code")
    )
