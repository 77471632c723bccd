"""Jobs over a folder with the tables documents, benchmark, pages and labels.

Each job applies one operator to a whole table and returns a row per document or
page.  Long results (spans, token ids, decoded texts) are returned as counts and
digests, by which two runs or two implementations can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm import (
    byte_bpe,
    decontamination,
    filter_audit,
    licenses,
    page_text,
    quality_rules,
    sharding,
    simhash,
    surrogates,
    token_files,
    toxicity,
    web_archive,
)
from adfunnel.session import work_dir
from adfunnel.sources.tables import table_path

# Surrogates depend on this setting; whoever knows it can test guesses, so a real run sets its own.
SURROGATE_KEY = "spark.adfunnel.surrogateKey"
END_OF_DOCUMENT = 1


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read(spark, base, "documents"), shingle=3, max_bits=2)
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document stand in 10-word windows of benchmark items, and of which items."""
    found = decontamination.find_benchmark_passages(_read(spark, base, "documents"), _read(spark, base, "benchmark"))
    hit = decontamination.hit_words("spans")
    return found.select("row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def byte_bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Each document's token count, with digests of its token ids and of the bytes decoded from them."""
    coded = byte_bpe.round_trip_documents(_read(spark, base, "documents"), byte_bpe.default_ranks())
    return coded.select("row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def main_text(spark: SparkSession, base: str) -> DataFrame:
    """The main text of each page, without menus, notices and other boilerplate."""
    found = page_text.extract_pages(_read(spark, base, "pages"))
    return found.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """License names and license texts in each document."""
    found = licenses.scan_licenses(_read(spark, base, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
                        F.col("named").alias("base_labels"), "labels", "score")


def token_files_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Each document's place and length in the corpus's token array, read back from its files."""
    path = work_dir(spark, "token_files")
    token_files.write_token_files(_read(spark, base, "documents"), path, token_files.default_tokenizer(), END_OF_DOCUMENT)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY, "example")


def private_surrogates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's text with invented data in place of personal data."""
    replaced = surrogates.replace_private_data(_read(spark, base, "documents"), surrogate_key(spark))
    return replaced.select("row.doc_id", "text", "n_replaced")


def web_archive_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Each page's record, read back from web archives in which repeated pages are revisits."""
    path = work_dir(spark, "web_archive")
    web_archive.write_archives(_read(spark, base, "pages"), path)
    return web_archive.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each document's toxicity score, learned from three quarters of the labels; the rest can test it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _read(spark, base, "documents")
    model = toxicity.fit_toxicity(docs, _read(spark, base, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("row.doc_id", "score", F.col("toxic").cast("int").alias("predicted")).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Each document's quality statistics, with the verdict of fixed limits and of rules learned from labels."""
    judged = quality_rules.judge(_read(spark, base, "documents"), _read(spark, base, "labels"))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What each of five text filters removes, per language, order of the filters and step."""
    audit = filter_audit.audit_filters(_read(spark, base, "documents"), _read(spark, base, "labels"))
    return audit.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """Each document's place in eight shards of nearly equal size."""
    dealt = sharding.deal_into_shards(_read(spark, base, "documents"), shards=8)
    return dealt.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
