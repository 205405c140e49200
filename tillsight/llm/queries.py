"""The corpus operators over a landing folder: each takes (spark, data_dir) and reads whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import collocations, decontamination, licenses, near_duplicates, packing, secrets, sharding, similar_vectors, toxicity, url_rules, vector_codes, warc
from tillsight.sources.tables import read_table
from tillsight.sources.workspace import new_run_dir


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license notices of every document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets in every document."""
    return secrets.secret_report(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens with the corpus's own mixture of sources."""
    return packing.piece_report(packing.pack_documents(read_table(spark, data_dir, "documents")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 40 shards of nearly equal bytes."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and report every payload."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.page_report(warc.read_payloads(spark, path))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that hold questions of the benchmark, also with exchanged values."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    return toxicity.score_held_out(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share at least 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=85)


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress all embedding vectors to 16 codes of one byte each."""
    return vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))


def near_equal_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embedding vectors that have a cosine of 0.95 or more."""
    return similar_vectors.near_equal_vectors(read_table(spark, data_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the phrases of two and three words that belong together most, for each language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
