"""Lookup joins with a checked broadcast.

A lookup side (one row per key: counts, statistics, dictionary codes) is
broadcast only after its row count has been measured against a bound; beyond
the bound the join is a shuffle join, where adaptive execution splits a hot
key's partition of the row side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 2 million lookup rows of a few numeric columns stay well under 100 MB
# per executor once broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


class Lookup:
    """A persisted lookup table whose row count has been measured once."""

    def __init__(self, df: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, rows: int | None = None):
        self.df = df if rows is not None else df.persist(StorageLevel.MEMORY_AND_DISK)
        self.rows = rows if rows is not None else self.df.count()
        self.max_broadcast_rows = max_broadcast_rows

    @property
    def broadcastable(self) -> bool:
        return self.rows <= self.max_broadcast_rows

    def side(self) -> DataFrame:
        return F.broadcast(self.df) if self.broadcastable else self.df

    def join(self, rows: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
        return rows.join(self.side(), on=on, how=how)

    def unpersist(self) -> None:
        self.df.unpersist()


def attach_once(rows: DataFrame, id_col: str, inputs: Sequence[str], add: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Append the columns that ``add`` derives from ``inputs``, moving the full-width rows only once.

    ``add`` gets the id and the inputs alone, so its shuffle joins carry narrow
    rows; its new columns then join the full rows by id.  Rows with equal ids must
    be copies, and ids not NULL.
    """
    narrow = rows.select(id_col, *[c for c in inputs if c != id_col])
    added = add(narrow)
    new = [c for c in added.columns if c not in narrow.columns]
    return rows.join(added.select(id_col, *new).dropDuplicates([id_col]), on=id_col, how="left").select(*rows.columns, *new)
