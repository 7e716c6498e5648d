"""From raw documents to packed training sequences.

``run(spark, data_dir)`` applies the stages in order to the table ``documents``.
Each stage's result is written as Parquet to the shared checkpoint folder and
read again as the next one's input, so a lost executor never costs more than the
stage at work.  All stages but the last return the columns of ``documents``, with
whatever other columns the table has, under any names.

The stages lower ``spark.sql.execution.arrow.maxRecordsPerBatch`` of the session to
1,000 rows.  Texts are long rows: with the usual 10,000, each task's buffers and
Python worker hold tens of megabytes of them at a time, several times over.

Every stage takes empty tables and returns an empty result for them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipflow.llm import credentials, decontaminate, language, near_dedup, packing
from zipflow.llm.queries import table, tokenizer_file
from zipflow.sinks.store import materialize

USED = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def in_small_batches(stage: Stage) -> Stage:
    """Hand texts to Python workers in small batches.

    The setting stays in the session, as a stage's result is computed after it returns.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
            spark.conf.set(BATCH_SETTING, BATCH_ROWS)
        return stage(spark, docs, data_dir)

    return run_stage


def keeps_other_columns(stage: Stage) -> Stage:
    """Hide the names of columns that the stages don't use, so that none can clash with a stage's own."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        plain = [name if name in USED else f"other_{i}" for i, name in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*plain), data_dir).select(*plain).toDF(*docs.columns)

    return run_stage


@in_small_batches
@keeps_other_columns
def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep texts in one of the languages learned from the documents' own labels.

    Null texts and texts without letters go.  Repeated rows are all judged alike.
    """
    return language.identify(docs, language.train(docs)).where(~F.col("lang_rejected"))


@in_small_batches
@keeps_other_columns
def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: four fifths of their runs of five words are the same.

    Of rows with the same id and text one stays, and of rows without an id one for each text.  Documents
    without words stay, and so do different texts with one id, unless another document stands for them.
    """
    # Rows without an id are named by their text, below all usual ids.
    by_text = -1 - F.xxhash64("text").bitwiseAND(2**62 - 1)
    named = docs.withColumn("name", F.coalesce(F.col("doc_id").cast("long"), by_text))
    groups = near_dedup.near_duplicates(named, "name", shingle_words=5, percent=80, bands=40, rows=6)
    dropped = materialize(groups.where(~F.col("kept")).select(F.col("doc_id").alias("name")).distinct(), "dropped")
    kept = named.join(dropped, "name", "left_anti").withColumn("text_key", F.xxhash64("text"))
    # Only rows that are repeated are moved to be told apart.
    repeated = materialize(kept.groupBy("name", "text_key").count().where("count > 1").drop("count"), "repeated")
    once = kept.join(repeated, ["name", "text_key"], "left_semi").select(kept.columns).dropDuplicates(["name", "text"])
    return kept.join(repeated, ["name", "text_key"], "left_anti").select(kept.columns).union(once)


@in_small_batches
@keeps_other_columns
def no_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions; null and empty texts hold none."""
    return decontaminate.without_questions(docs, table(spark, data_dir, "benchmark"))


@keeps_other_columns
def no_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials in the texts; every row stays, and null texts stay null."""
    found = credentials.find_secrets(docs)
    masked = found.withColumn("text", credentials.redact(F.col("text"), F.col("secrets")))
    return masked.withColumn("n_chars", F.char_length("text").cast("long"))


@in_small_batches
def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows into sequences of 2,048 tokens; a null or empty text is just an end token."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", no_benchmark),
    ("secret masking", no_secrets),
    ("sequence packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents that pass the stages."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
