"""Prepare a document corpus for training: drop, clean and encode, stage by stage.

Each stage takes (spark, docs, base), works on everything its predecessor kept, and
returns a table.  ``base`` is the folder that also holds the tables labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm import byte_bpe, decontamination, simhash, surrogates, toxicity
from adfunnel.llm.queries import surrogate_key
from adfunnel.session import materialize
from adfunnel.sources.tables import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that a model learned from the labelled ones calls toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(table_path(base, "labels")))
    return toxicity.score_toxicity(docs, model).where(~F.col("toxic")).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold ten neighbouring words of a benchmark item, or a whole shorter item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(base, "benchmark")))


def with_surrogates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data in the texts, and count their characters again."""
    replaced = surrogates.replace_private_data(docs, surrogate_key(spark))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return replaced.select(*[new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns])


def with_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Append each text's token ids (little-endian, 32 bits each), their number, and whether they decode to the text.

    They take the place of columns with the same names.
    """
    coded = byte_bpe.round_trip_documents(docs, byte_bpe.default_ranks())
    same = F.col("decoded") == F.coalesce("row.text", F.lit("")).cast("binary")
    new = {"token_ids": F.col("ids"), "n_tokens": (F.octet_length("ids") / 4).cast("long"), "round_trip": same}
    return coded.select(*[F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in new], *[value.alias(name) for name, value in new.items()])


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_passages", without_benchmark_passages),
    ("private_data", with_surrogates),
    ("tokens", with_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the table documents; each result is written to the shared work folder before the next stage."""
    docs = spark.read.parquet(table_path(base, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), f"corpus_{name}")
    return docs
