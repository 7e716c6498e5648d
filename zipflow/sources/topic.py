"""The live topic of view messages.

In production this is a Kafka topic (``format="kafka"`` with the usual
``kafka.bootstrap.servers`` / ``subscribe`` options).  A directory of files
with the same record layout (offset, partition, key, value, topic,
timestamp, timestampType) serves as a replayable copy of it; both give the
same streaming DataFrame, so everything downstream is shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipflow.schemas import TOPIC_RECORD


def topic_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Stream of topic records.  For Kafka pass ``fmt="kafka"`` and its options."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        reader = reader.schema(TOPIC_RECORD)
    return reader.load(path) if path is not None else reader.load()


def topic_table(spark: SparkSession, path: str, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """The same records read as a batch (for backfills and checks)."""
    return spark.read.format(fmt).options(**(options or {})).schema(TOPIC_RECORD).load(path)


def record_lines(records: DataFrame) -> DataFrame:
    """partition, offset, received, value (UTF-8 text); the message key is dropped."""
    return records.select("partition", "offset", F.col("timestamp").alias("received"),
                          F.col("value").cast("string").alias("value"))
