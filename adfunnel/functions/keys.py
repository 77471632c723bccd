"""Text keys of crossed categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_text(x: Column | str) -> Column:
    """Decimal text of an integer column: no decimal point, no leading zeros, '-' for negatives.

    Each column is cast on its own, so a key never depends on the type of a
    neighbouring column.
    """
    col = F.col(x) if isinstance(x, str) else x
    return col.cast("long").cast("string")


def cross_key(*cols: Column | str, sep: str = "@") -> Column:
    """Join the decimal text of several integer columns with ``sep``, e.g. ``3@5``.

    NULL inputs should be filled before this call; a NULL part makes the key NULL
    rather than silently shortening it.
    """
    if len(cols) < 2:
        raise ValueError("a crossed key needs at least two columns")
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(integer_text(c))
    return F.concat(*parts)
