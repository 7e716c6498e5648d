"""Readers for the ZIP catalog and market files, giving line or text DataFrames.

Parsing happens in :mod:`zipflow.operators.market`, so the same rules apply
whether the lines come from the original files or from a table copy of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_catalog_lines(spark: SparkSession, path: str, line_sep: str = "\r") -> DataFrame:
    """The ZIP catalog text file as ``entry`` lines (the shipped file separates by CR)."""
    return spark.read.option("lineSep", line_sep).text(path).withColumnRenamed("value", "entry")


def read_wide_market(spark: SparkSession, path: str) -> DataFrame:
    """A tab-separated wide market file with a header, every column as text."""
    return (spark.read.option("sep", "\t").option("header", True)
            .option("inferSchema", False).csv(path))


def read_period_lines(spark: SparkSession, path: str) -> DataFrame:
    """Headerless per-period files ``<period>.txt`` as (file_name, line)."""
    return (spark.read.option("pathGlobFilter", "*.txt").text(path)
            .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")))
