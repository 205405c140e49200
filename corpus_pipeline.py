"""From raw documents to packed training sequences.

Every stage keeps all columns, and rows that it has nothing to say about: null
and empty texts are clean, rows without doc_id stay, and repeated rows share
their fate.

``run`` takes the table ``documents`` of a landing folder through all stages.
Each stage is written as Parquet into the shared folder and read again, so a
lost executor repeats tasks of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import decontamination, near_duplicates, packing, secrets, toxicity
from tillsight.llm.common import materialize
from tillsight.sources.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for those whose doc_id is in ``rejected``; rows without doc_id stay."""
    # The rejected grow with the corpus and are never broadcast.
    ids = materialize(rejected.select("doc_id").distinct(), "rejected").hint("merge")
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones does not find toxic; without any toxic label, all."""
    scores = toxicity.score(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))
    return without(docs, scores.where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles; texts without words are in no group."""
    return without(docs, near_duplicates.near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without questions of the benchmark; with an empty benchmark, all."""
    return without(docs, decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with each secret in their texts replaced by its kind and n_chars corrected."""
    clean = secrets.find_secrets(docs.withColumnRenamed("spans", "own_spans")).withColumn("text", secrets.redact(F.col("text"), F.col("spans")))
    clean = clean.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return clean.drop("spans").withColumnRenamed("own_spans", "spans").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 1,024 tokens, as pieces of documents with their token ids; an empty text is its end token."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences made of all documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
