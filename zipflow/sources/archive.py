"""The event archive: raw view lines landed in hourly folders.

Four layouts are supported and give the same line DataFrame
(``msg_offset, topic_partition, archive_hour, value``):

* a table with an ``archive_hour`` column (``yyyy/MM/dd/HH``), for example
  Parquet written by an archiver; period scans filter on that column, which
  Parquet receives as a pushed filter (or a partition filter when the table
  is partitioned by it);
* Parquet under ``dt=yyyy-MM-dd/hr=HH`` folders (:func:`write_archive_partitioned`),
  where period scans are partition filters;
* gzip text files under ``dt=yyyy-MM-dd/hr=HH`` folders, as
  :func:`zipflow.streaming.archive.archive_topic` writes them; period scans
  become partition filters and read no other folder;
* gzip text files in bare ``yyyy/MM/dd/HH`` folders, which
  :func:`import_hour_folders` loads into the Parquet layout.

A scan of an hour with no lines gives no rows, never an error.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipflow.functions.times import archive_folder, parse_event_time, previous_period
from zipflow.operators.parse import decode
from zipflow.schemas import ARCHIVE_LINE
from zipflow.sinks.store import path_exists

#: How much text a task sorts at once when an archive is rewritten.
TASK_BYTES = 64 * 2**20

TEXT_LAYOUT = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("dt", T.StringType()),
    T.StructField("hr", T.StringType()),
])


def read_archive_table(spark: SparkSession, path: str) -> DataFrame:
    """Archive lines stored as a table (Parquet) with an ``archive_hour`` column."""
    return spark.read.parquet(path)


def read_archive_text(spark: SparkSession, root: str) -> DataFrame:
    """Archive lines from gzip text files under ``dt=.../hr=...`` folders.

    ``msg_offset`` and ``topic_partition`` are not kept in text files and are null.
    """
    df = spark.read.schema(TEXT_LAYOUT).option("lineSep", "\n").text(root)
    return df.select(
        F.lit(None).cast("bigint").alias("msg_offset"),
        F.lit(None).cast("int").alias("topic_partition"),
        F.concat_ws("/", F.regexp_replace("dt", "-", "/"), F.col("hr")).alias("archive_hour"),
        "value", "dt", "hr")


def tasks_for(lines: DataFrame) -> int:
    """How many tasks share the lines, so that none gets more text when the archive grows."""
    return max(1, math.ceil((lines.agg(F.sum(F.octet_length("value"))).first()[0] or 0) / TASK_BYTES))


def write_archive_partitioned(lines: DataFrame, root: str, max_records_per_file: int = 5_000_000,
                              tasks: int | None = None) -> None:
    """Store archive lines as Parquet in ``dt=yyyy-MM-dd/hr=HH`` folders of their archive hour.

    This is the layout period scans want at scale: a one-hour refresh then
    lists and reads one folder.  Rows are range-partitioned by (folder,
    topic partition, offset), so a busy hour is written by as many tasks as
    its size needs and each file holds a contiguous, ordered run of offsets.
    ``tasks`` is their number, by default that of the session's shuffles.
    """
    folder = F.col("archive_hour")
    number = [] if tasks is None else [tasks]
    (lines.withColumn("dt", F.regexp_replace(F.substring(folder, 1, 10), "/", "-"))
     .withColumn("hr", F.substring(folder, 12, 2))
     .repartitionByRange(*number, "dt", "hr", "topic_partition", "msg_offset")
     .write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("dt", "hr").parquet(root))


def read_archive_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Archive lines written by :func:`write_archive_partitioned` (folder columns dt, hr)."""
    schema = T.StructType(ARCHIVE_LINE.fields + [T.StructField("dt", T.StringType()),
                                                 T.StructField("hr", T.StringType())])
    return spark.read.schema(schema).parquet(root)


def read_hour_folders(spark: SparkSession, root: str, hours: list[dt.datetime] | None = None) -> DataFrame:
    """``archive_hour, value`` of text files in bare ``yyyy/MM/dd/HH`` folders, all or those of ``hours``.

    Hours without a folder give no rows.
    """
    if hours is None:
        paths = [f"{root}/*/*/*/*"] if path_exists(spark, root) else []
    else:
        paths = [p for h in hours if path_exists(spark, p := f"{root}/{archive_folder(h)}")]
    if not paths:
        return spark.createDataFrame([], "archive_hour string, value string")
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"(\d{4}/\d\d/\d\d/\d\d)/[^/]+$", 1)
    return spark.read.option("lineSep", "\n").text(paths).select(folder.alias("archive_hour"), "value")


def import_hour_folders(spark: SparkSession, source: str, root: str, hours: list[dt.datetime] | None = None) -> None:
    """Load bare hour folders into the archive at ``root``, which :func:`read_archive_partitioned` reads.

    Every loaded hour replaces what the archive held of it, so loading it again
    adds nothing.  A source file belongs to one hour, so nothing is shuffled.
    """
    lines = read_hour_folders(spark, source, hours)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in ARCHIVE_LINE if f.name not in lines.columns]
    (lines.select("*", *missing)
     .withColumn("dt", F.regexp_replace(F.substring("archive_hour", 1, 10), "/", "-"))
     .withColumn("hr", F.substring("archive_hour", 12, 2))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt", "hr").parquet(root))


def compacted(archive: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each message once, filed under the hour of its event time.

    Deliveries are dealt to ``tasks`` tasks by their place before any is sorted, by default as many as the text needs.

    Rows equal in partition and offset are deliveries of one message; rows that
    lack either can't be told to be copies and all stay.  A message without a
    real event time keeps its (first) archive hour.
    """
    fields = ("archive_hour", "producer_key", "value")
    place = ("topic_partition", "msg_offset")
    known = F.col("topic_partition").isNotNull() & F.col("msg_offset").isNotNull()
    dealt = archive.where(known).repartition(tasks or tasks_for(archive), *place)
    once = dealt.groupBy(*place).agg(F.min(F.struct(*fields)).alias("m")).select(*place, "m.*")
    rows = once.unionByName(archive.where(~known).select(*place, *fields))
    lines = decode(rows, keep=(*place, "producer_key", "archive_hour"))
    hour = F.date_format(parse_event_time(F.col("_event.timestamp")), "yyyy/MM/dd/HH")
    return lines.select(*place, "producer_key", F.coalesce(hour, "archive_hour").alias("archive_hour"), "value")


def day_hours(day: dt.datetime) -> list[dt.datetime]:
    """The 24 hours of a calendar day."""
    start = day.replace(hour=0, minute=0, second=0, microsecond=0)
    return [start + dt.timedelta(hours=h) for h in range(24)]


def scan_hours(archive: DataFrame, hours: list[dt.datetime]) -> DataFrame:
    """Lines of the given hour folders only.

    On the text layout the test is on the partition columns ``dt``/``hr`` so
    that folder pruning applies; on a table it is an ``IN`` on
    ``archive_hour`` pushed to the scan.
    """
    if "dt" in archive.columns and "hr" in archive.columns:
        pairs = [(h.strftime("%Y-%m-%d"), h.strftime("%H")) for h in hours]
        cond = None
        for d in sorted({p[0] for p in pairs}):
            hrs = [p[1] for p in pairs if p[0] == d]
            c = (F.col("dt") == d) & F.col("hr").isin(hrs)
            cond = c if cond is None else cond | c
        return archive.where(cond)
    return archive.where(F.col("archive_hour").isin([archive_folder(h) for h in hours]))


def scan_previous_hour(archive: DataFrame, as_of) -> DataFrame:
    """Lines of the clock hour before the one containing ``as_of`` (not the trailing 60 min)."""
    return scan_hours(archive, [previous_period(as_of, "hour")])


def scan_previous_day(archive: DataFrame, as_of) -> DataFrame:
    """Lines of the 24 hour folders of the calendar day before ``as_of``'s day."""
    return scan_hours(archive, day_hours(previous_period(as_of, "day")))


def folder_time(archive_hour: F.Column) -> F.Column:
    """An ``yyyy/MM/dd/HH`` folder name as the timestamp of its hour."""
    return F.try_to_timestamp(archive_hour, F.lit("yyyy/MM/dd/HH"))
