"""A training corpus from raw documents: filtered, deduplicated, cleaned and packed.

``STAGES`` lists the steps. Each takes (spark, docs, base_dir), with what the step before it
kept, and returns a DataFrame; all but the last return the columns of ``documents``. ``run``
applies them, storing each step's rows as Parquet in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import decontaminate, near_duplicates, packing, queries, secret_scan, toxicity
from starforge.session import new_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Without the documents that the toxicity model rejects."""
    labels = queries.table(spark, base_dir, "labels").where(~queries.held_out())
    model = toxicity.fit_toxicity(docs, labels)
    return docs.where(toxicity.toxicity_score(docs, model) < toxicity.THRESHOLD)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Without the documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, queries.table(spark, base_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Training sequences of token ids."""
    return packing.pack_documents(docs, queries.tokenizer_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages, from ``documents`` to packed sequences."""
    docs = queries.table(spark, base_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
