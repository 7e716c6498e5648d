"""The text operators applied to the tables of a data folder.

Each function takes a session and the folder that holds the Parquet tables
``documents``, ``pages``, ``benchmark`` and ``labels``, and returns one result.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipflow.llm import (credentials, decontaminate, divergence, language, licenses, near_dedup, packing,
                         periodic_runs, pieces, ranked_search, rule_ensemble, tokens, warc)
from zipflow.sinks.store import new_work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents that models never learn from; null for a null id."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind and a digest of the plain findings, then all spans."""
    found = credentials.find_secrets(table(spark, data_dir, "documents"))
    plain = F.filter("secrets", lambda s: s["rank"] < 3)

    def count(rank: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")

    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(credentials.listed(plain), 256).alias("base_sha256"),
                        credentials.listed(F.col("secrets")).alias("spans"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with license notices, and which."""
    return licenses.find_licenses(table(spark, data_dir, "documents")).where(F.size("licenses") > 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document, learned from three quarters of them."""
    docs = table(spark, data_dir, "documents")
    models = language.train(docs.where(~is_held_out(F.col("doc_id"))))
    return language.identify(docs.select("doc_id", "text"), models).select(
        "doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred",
        F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and list the records read back."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), path, date="2025-01-01T00:00:00Z")
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens with the corpus's mixture of sources."""
    pieces = packing.pack(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"),
                         F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score per document from rules learned on the labels of three quarters of them."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = rule_ensemble.train(docs.select("doc_id", "text"), labels.where(~is_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one to keep."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of each document and whether it reads like its language."""
    docs = table(spark, data_dir, "documents")
    return divergence.judge(docs, divergence.references(docs))


def leaked_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, as they stand or with other numbers, units or names."""
    return decontaminate.find_questions(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 2,048 tokens."""
    counted = tokens.count_tokens(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share the most words with each benchmark question."""
    return ranked_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's piece ids and of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = pieces.decode(pieces.encode(table(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, the one with most periods, and digests of all runs and of the
    text without repeats."""
    found = periodic_runs.collapse_runs(docs)
    more_periods = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(more_periods(b, a), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
