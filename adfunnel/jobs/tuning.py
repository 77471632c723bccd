"""Jobs that choose the settings of feature preparation from the impressions themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.config import PRESET
from adfunnel.jobs.common import dataset, filled_labelled
from adfunnel.operators.rows import add_day_cycle
from adfunnel.operators.steps import find_steps
from adfunnel.operators.tuning import cross_losses, min_count_losses

P = PRESET
MIN_COUNTS = (1, 10, 100, 1000, 10_000)


def measure_steps(spark: SparkSession, base: str) -> DataFrame:
    """Each measure's counting unit, by which deliveries can be quantized without a list of steps."""
    return find_steps(dataset(spark, base).labelled(), P.measure_cols)


def min_count_search(spark: SparkSession, base: str) -> DataFrame:
    """How well encodings with each minimum count predict the next day's installs, per encoded key."""
    return min_count_losses(filled_labelled(spark, base), P.beta_keys, P.install_col, P.day_col, MIN_COUNTS)


def cross_candidates(spark: SparkSession, base: str) -> DataFrame:
    """How well the install rates of each pair of categories predict the validation day, beside its columns alone."""
    rows = add_day_cycle(filled_labelled(spark, base), P.day_col, P.cycle_col, P.cycle_period)
    columns = [P.cycle_col, *[c for c in P.category_cols if c not in P.excluded]]
    return cross_losses(rows, columns, P.install_col, F.col(P.day_col) == P.validation_day, P.min_count)
