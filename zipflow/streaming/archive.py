"""Landing raw topic messages in hourly gzip text folders, and a reject side output.

Each message value is written unchanged as one text line under
``dt=yyyy-MM-dd/hr=HH``, the hour of its *event* time when the value holds a
real one, else of its receive time.  Archiving by event time means an hourly
batch refresh finds late messages in the folder of the hour they belong to.

Each micro-batch has folders of its own within the hours (``batch=7``), which a
replay writes anew, so a restart from the checkpoint neither loses nor repeats a
line.  After its lines, a batch's hours are noted in a ledger: batch jobs refresh
exactly the hours that got messages since they last looked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zipflow.functions import parse_event_time
from zipflow.operators.parse import decode
from zipflow.sinks.store import path_exists, subfolders

_J = "_event"


def archive_folders(records: DataFrame) -> DataFrame:
    """value (text) and offset with dt and hr of its event hour, or of its receive hour."""
    lines = records.select(F.col("value").cast("string").alias("value"), "offset",
                           F.col("timestamp").alias("received"))
    d = decode(lines, keep=("received", "offset"))
    when = F.coalesce(parse_event_time(F.col(_J)["timestamp"]), F.col("received"))
    return d.select("value", "offset", F.date_format(when, "yyyy-MM-dd").alias("dt"),
                    F.date_format(when, "HH").alias("hr"))


def archive_topic(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Start the stream that lands records as gzip text partitioned by dt, hr and batch.

    Rows are grouped by hour before the write.  A busy hour is split over as many
    tasks as its volume needs, and each writes one file.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        hours = Observation()
        rows = archive_folders(batch).select("value", "dt", "hr", F.lit(batch_id).alias("batch"))
        (rows.observe(hours, F.collect_set(F.struct("dt", "hr")).alias("found"))
         .hint("rebalance", "dt", "hr")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "gzip")
         .option("lineSep", "\n").partitionBy("dt", "hr", "batch").text(root))
        found = [(h["dt"], h["hr"]) for h in hours.get["found"]]
        (batch.sparkSession.createDataFrame(found, "dt string, hr string").coalesce(1)
         .write.mode("overwrite").json(f"{ledger(root)}/batch={batch_id}"))

    return (records.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def ledger(root: str) -> str:
    """The folder beside an archive that lists, for each landed batch, the hours it has lines of."""
    return f"{root.rstrip('/')}.hours"


def landed_hours(spark: SparkSession, root: str, after: int = -1) -> tuple[list[dt.datetime], int]:
    """The hours that got lines in batches later than ``after``, in order, and the last batch."""
    batches = [n for b in subfolders(spark, ledger(root)) if (n := int(b.split("=")[1])) > after
               and path_exists(spark, f"{ledger(root)}/{b}/_SUCCESS")]
    if not batches:
        return [], after
    rows = spark.read.schema("dt string, hr string").json([f"{ledger(root)}/batch={n}" for n in batches]).distinct().collect()
    return sorted(dt.datetime.strptime(f"{r.dt} {r.hr}", "%Y-%m-%d %H") for r in rows), max(batches)


def write_rejects(rejects: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Start the append stream of rejected records into a Parquet quarantine."""
    return (rejects.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start(path))
