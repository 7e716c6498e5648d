"""Per-period market files: one ZIP-sorted, tab-separated file per period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_period_files(market: DataFrame, path: str) -> None:
    """Write (zipcode, period, value) as ``period=<n>/part-*.csv`` files of ``ZIP<TAB>value``.

    Rows are hash-partitioned by period, so each period is written by exactly
    one task (one file), sorted by ZIP within it.
    """
    (market.select("zipcode", "value", "period")
     .repartition("period").sortWithinPartitions("period", "zipcode")
     .write.mode("overwrite").option("sep", "\t").option("header", False)
     .partitionBy("period").csv(path))


def read_period_files(spark: SparkSession, path: str, number: str = "BIGINT") -> DataFrame:
    """Files written by :func:`write_period_files`, back as zipcode, period, value."""
    return (spark.read.schema(f"zipcode STRING, value {number}, period INT")
            .option("sep", "\t").option("header", False).csv(path)
            .select("zipcode", "period", "value"))
