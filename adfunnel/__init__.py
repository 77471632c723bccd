"""adfunnel: feature engineering and install prediction for ad impressions on Spark.

The library is a set of DataFrame operators (``adfunnel.operators``), column
expressions (``adfunnel.functions``), readers and writers (``adfunnel.sources``),
composed pipelines and model training (``adfunnel.plans``), Structured Streaming
jobs (``adfunnel.streaming``) and ready-made jobs over an impressions data set
(``adfunnel.jobs``).  Every operator builds a lazy Spark plan; nothing is
collected to the driver except scalars and fitted model trees.
"""

from adfunnel.config import Preset, PRESET

__all__ = ["Preset", "PRESET"]
