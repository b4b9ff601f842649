"""The operators of this subpackage applied to the corpus tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (
    byte_bpe, decontaminate, filter_audit, language, near_duplicates, neighbours, packing, page_text, repeats, secret_scan,
    sharding, toxicity, url_filter,
)

URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)
#: Vocabulary of the packed sequences, in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"
#: Ranks of the byte-level vocabulary, in the same folder.
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def held_out():
    """Whether a document is kept from training: a third of all, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return decontaminate.find_contamination(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block for every page's URL."""
    return url_filter.judge_urls(table(spark, base_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt without the held-out third."""
    docs = table(spark, base_dir, "documents")
    found = language.identify_languages(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt without the held-out third."""
    docs = table(spark, base_dir, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, base_dir, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return neighbours.nearest_neighbours(table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document, with a checksum of those in known formats."""
    found = secret_scan.scan_secrets(table(spark, base_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_list(known), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document cut into sequences of power-of-two lengths, with lengths and checksums of their token ids."""
    packed = packing.pack_documents(table(spark, base_dir, "documents"), tokenizer_path())
    return packed.withColumns({
        "length": F.size("token_ids").cast("long"), "ids_crc32": packing.ids_checksum(F.col("token_ids")),
    }).drop("token_ids")


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on shingles of four words."""
    return near_duplicates.near_duplicate_groups(table(spark, base_dir, "documents"), words=4)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    found = page_text.extract_main_text(table(spark, base_dir, "pages"), keep=("page_id", "url"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in sixteen shards of nearly equal bytes."""
    placed = sharding.shard_documents(table(spark, base_dir, "documents"))
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def byte_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and checksum of every document's byte-level token ids, and a checksum of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS)
    encoded = byte_bpe.encode_texts(table(spark, base_dir, "documents"), ranks)
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decoded(encoded, ranks), 256).alias("decoded_sha256"))


def filter_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each quality filter removes from every source, at each place of every order of the filters."""
    failed = filter_audit.failed_filters(table(spark, base_dir, "documents"), "source")
    return filter_audit.audit_orders(failed, table(spark, base_dir, "labels"))


def repeat_report(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the longest one, and checksums of all and of the collapsed text."""
    found = repeats.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                         F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, start, period = (F.col(f"longest.{name}") for name in ("length", "col2", "col3"))
    return found.select("doc_id", "n_runs", (-start).alias("start"), length.alias("length"), (-period).alias("period"),
                        F.floor(1000 * length / -period).cast("long").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
