"""Column expressions that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it, also per element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def split_words(text: Column, breaks: str) -> Column:
    """The non-empty parts of a text between runs of the characters in ``breaks``; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{breaks}]+"), "")


def rolling(items: Column, length: int, of: Callable[..., Column], kind: str) -> Column:
    """``of`` the items of every window of ``length`` neighbours, as an array of type ``kind``; empty if there are fewer."""
    windows = F.transform(F.sequence(F.lit(0), F.size(items) - length), lambda i: of(*[F.get(items, i + k) for k in range(length)]))
    return F.when(F.size(items) >= length, windows).otherwise(F.array().cast(f"array<{kind}>"))
