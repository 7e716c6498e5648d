"""Encoding activity rows back into keyed wire messages, as the producers send them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipflow.functions.times import EVENT_TIME_FORMAT


def encode_messages(events: DataFrame, key: str = "producer_key") -> DataFrame:
    """key, value: compact wire JSON with normalized ZIPs and an unbraced integer price.

    All leaves are strings; a null leaf is left out (``to_json`` drops null
    fields).  Parsing the value again gives back the same event.
    """
    body = F.struct(
        F.date_format("event_ts", EVENT_TIME_FORMAT).alias("timestamp"),
        F.struct(F.col("user_id").alias("id"), F.col("user_zipcode").alias("zipcode")).alias("user"),
        F.struct(F.col("house_zipcode").alias("zipcode"),
                 F.col("price").cast("string").alias("price")).alias("house"))
    return events.select(F.col(key).cast("string").alias("key"), F.to_json(body).alias("value"))


def publish(messages: DataFrame, fmt: str = "kafka", path: str | None = None,
            options: dict[str, str] | None = None) -> None:
    """Send (key, value) messages to a Kafka topic, or write them to a folder.

    ``fmt="kafka"`` needs ``kafka.bootstrap.servers`` and ``topic`` options;
    ``fmt="json"`` writes one ``{"key":...,"value":...}`` line per message.
    """
    w = messages.write.options(**(options or {}))
    if fmt == "kafka":
        w.format("kafka").save()
    else:
        w.mode("overwrite").format(fmt).save(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Messages written with ``fmt="json"``."""
    return spark.read.schema("key STRING, value STRING").json(path)
