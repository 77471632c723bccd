"""How far each delivery's values lie from those of the other deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.operators.ordered import ordered_running_counts
from adfunnel.session import materialize


def delivery_drift(labelled: DataFrame, scoring: DataFrame, features: Sequence[str], delivery: str) -> DataFrame:
    """(delivery, labelled, feature, missing_share, peer_missing_share, distance) per delivery and feature.

    A delivery's peers are the labelled rows of all other deliveries.  ``distance``
    is the largest gap between the two cumulative distributions (the two-sample
    Kolmogorov-Smirnov statistic), NULL when a side has no values; NULL and NaN
    are missing.  Rows are counted per value before the first shuffle.  Between two
    values of a delivery only its peers' share changes, and never downwards, so the
    largest gap lies at one of the delivery's own values or just before it.
    """
    names = F.array(*map(F.lit, features))

    def values(df: DataFrame, is_labelled: bool) -> DataFrame:
        numbers = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in features]
        return df.select(F.col(delivery), F.lit(is_labelled).alias("labelled"), F.posexplode(F.array(*numbers)).alias("i", "x"))

    part = [delivery, "labelled", "i"]
    counts = values(labelled, True).unionByName(values(scoring, False)).groupBy(*part, "x").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts, "value_counts")
    present = F.coalesce(F.sum(F.when(F.col("x").isNotNull(), F.col("n"))), F.lit(0))
    sizes = counts.groupBy(*part).agg(F.sum("n").alias("rows"), present.alias("present"))
    # a row per feature
    totals = sizes.where("labelled").groupBy("i").agg(F.sum("rows").alias("all_rows"), F.sum("present").alias("all_present"))
    own_rows, own_present = (F.when(F.col("labelled"), F.col(c)).otherwise(0) for c in ("rows", "present"))
    sizes = sizes.join(F.broadcast(totals), "i", "left").select(
        *part, "rows", "present", (F.coalesce("all_rows", F.lit(0)) - own_rows).alias("peer_rows"), (F.coalesce("all_present", F.lit(0)) - own_present).alias("peer_present"))

    known = counts.where("x is not null")
    together = known.groupBy("i", "x").agg(F.sum(F.when(F.col("labelled"), F.col("n")).otherwise(0)).alias("all_n"))
    together = ordered_running_counts(together, ["i"], "x", "all_n").select("i", "x", "all_n", F.col("cum").alias("all_cum"))
    own = ordered_running_counts(known, part, "x", "n").select(*part, "x", "n", "cum")
    at = own.join(together, ["i", "x"]).join(sizes.where("present > 0 and peer_present > 0"), part)
    is_peer = F.col("labelled").cast("int")  # the delivery's own rows are among all labelled ones

    def gap(n, total):
        return F.abs(n / F.col("present") - (total - is_peer * n) / F.col("peer_present"))

    here, before = gap(F.col("cum"), F.col("all_cum")), gap(F.col("cum") - F.col("n"), F.col("all_cum") - F.col("all_n"))
    distances = at.groupBy(*part).agg(F.max(F.greatest(here, before)).alias("distance"))
    peer_missing = F.when(F.col("peer_rows") > 0, (F.col("peer_rows") - F.col("peer_present")) / F.col("peer_rows"))
    return sizes.join(distances, part, "left").select(
        delivery, "labelled", F.get(names, "i").alias("feature"), ((F.col("rows") - F.col("present")) / F.col("rows")).alias("missing_share"),
        peer_missing.alias("peer_missing_share"), "distance")
