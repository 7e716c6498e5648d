"""Live per-second counts from the topic, kept in keyed Parquet views.

With a lateness bound, ``live_counts`` is a stateful streaming aggregate keyed by
(ZIP[, viewer ZIP], event second): the state of seconds older than the watermark is
dropped, and so are events that late.  Totals are emitted in update mode and written
by key through ``foreachBatch``; a replayed batch rewrites the same totals.

Without a bound, a stream would have to keep every second in its state.  ``add_live_counts``
keeps none: each micro-batch is counted on its own and added to the view, which
remembers the last batch it holds, so a replayed batch is not added again.

The history has one folder per minute, so a batch rewrites only the minutes it
has events of, and a feed reads only those it shows.  The retained live view is small
(keys x retention); every batch writes a new version of it without expired rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipflow.functions import truncate
from zipflow.operators.parse import classify, parse_events
from zipflow.sinks.store import KeyedView, VersionedTable
from zipflow.sources.topic import record_lines

ZIP_LIVE = T.StructType([
    T.StructField("house_zipcode", T.StringType()),
    T.StructField("bucket_ts", T.TimestampType()),
    T.StructField("views", T.LongType()),
])

PAIR_LIVE = T.StructType([T.StructField("user_zipcode", T.StringType())] + ZIP_LIVE.fields)

MINUTE = "%Y%m%d%H%M"


def _by_minute() -> tuple[str, F.Column]:
    """Live history is stored one folder per minute of event time."""
    return ("minute", F.date_format("bucket_ts", "yyyyMMddHHmm"))


def topic_events(records: DataFrame) -> DataFrame:
    """Valid topic records as activity rows plus ``received`` (the broker time)."""
    return parse_events(record_lines(records), keep=("received",)).select(
        "event_ts", "user_id", "user_zipcode", "house_zipcode", "price", "received")


def topic_rejects(records: DataFrame) -> DataFrame:
    """Topic records that cannot be counted: partition, offset, value, reason."""
    c = classify(record_lines(records), keep=("partition", "offset"))
    return c.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


def live_counts(events: DataFrame, pair: bool = False, lateness_seconds: int | None = None,
                grain: str = "second") -> DataFrame:
    """Views per house ZIP (and viewer ZIP when ``pair``) and event second (or minute).

    On a stream these are running totals; without ``lateness_seconds`` their state grows forever.
    """
    e = events.withColumn("bucket_ts", truncate("event_ts", grain))
    if lateness_seconds is not None:
        e = e.withWatermark("bucket_ts", f"{int(lateness_seconds)} seconds")
    keys = (["user_zipcode"] if pair else []) + ["house_zipcode", "bucket_ts"]
    return e.groupBy(*keys).agg(F.count(F.lit(1)).alias("views"))


def live_view(spark: SparkSession, path: str, pair: bool = False) -> KeyedView:
    """Keyed store of live counts, partitioned by minute so upserts touch recent files only."""
    keys = (["user_zipcode"] if pair else []) + ["house_zipcode", "bucket_ts"]
    return KeyedView(spark, path, PAIR_LIVE if pair else ZIP_LIVE, keys, _by_minute())


def read_live_view(view: KeyedView, since: dt.datetime | None = None,
                   until: dt.datetime | None = None) -> DataFrame:
    """The live history; with bounds, only the folders of the minutes between them are read."""
    if since is None and until is None:
        return view.read()
    first, last = since or dt.datetime(1, 1, 1), until or dt.datetime(9999, 12, 31, 23, 59)
    return view.read_range(int(first.strftime(MINUTE)), int(last.strftime(MINUTE)))


def newest_minutes(view: KeyedView, rows: int) -> DataFrame:
    """The newest minutes of the live history that hold at least ``rows`` rows together; older ones aren't read."""
    minutes, some = view.values(), 1
    while True:
        newest = view.read_partitions(minutes[-some:])
        if some >= len(minutes) or newest.limit(rows).count() >= rows:
            return newest
        some *= 4


def trending(per_minute: DataFrame, minutes: int = 5, n: int = 10) -> DataFrame:
    """The ``n`` most viewed ZIPs of the last ``minutes`` before each full minute.

    Each minute's count is added to the windows that hold it, so the windows
    cost ``minutes`` rows per ZIP and minute, not per event.
    """
    ends = F.transform(F.sequence(F.lit(1), F.lit(minutes)), lambda m: F.col("bucket_ts") + F.make_dt_interval(mins=m))
    windows = (per_minute.select("house_zipcode", "views", F.explode(ends).alias("window_end"))
               .groupBy("window_end", "house_zipcode").agg(F.sum("views").alias("views")))
    order = Window.partitionBy("window_end").orderBy(F.desc("views"), "house_zipcode")
    return (windows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("window_end", "rank", "house_zipcode", "views"))


class RetainedLiveView:
    """The live view the feed reads: replaced each batch, rows older than ``ttl``
    before the newest second are dropped.

    Its size is bounded by keys x retention, so rewriting it is cheap.
    """

    def __init__(self, spark: SparkSession, path: str, ttl_seconds: int = 120):
        self.ttl = ttl_seconds
        self.store = VersionedTable(spark, path, ZIP_LIVE)

    def apply(self, updates: DataFrame) -> None:
        """Replace counts by key, then drop rows at or before newest - ttl."""
        u = updates.select("house_zipcode", "bucket_ts", "views")
        old = self.store.read()
        same = [old[k].eqNullSafe(u[k]) for k in ("house_zipcode", "bucket_ts")]
        merged = old.join(u, same, "left_anti").unionByName(u)
        # The newest second is a scalar subquery: computed once, no join.
        newest = merged.select(F.max("bucket_ts")).scalar()
        ttl = F.make_dt_interval(secs=F.lit(self.ttl))
        self.store.replace(merged.where(F.col("bucket_ts") > newest - ttl))

    def read(self) -> DataFrame:
        return self.store.read()


def stream_upsert(stream: DataFrame, sink, checkpoint: str, trigger: dict | None = None,
                  query_name: str | None = None, output_mode: str = "update"):
    """Start a stream whose every micro-batch is written by key into ``sink``.

    ``sink`` is a :class:`KeyedView` (rows replace rows with the same key) or
    a :class:`RetainedLiveView`.  A batch replayed after a failure rewrites the
    same rows, so together with the checkpoint the result is exactly once.
    ``trigger`` defaults to a 5 s processing-time trigger, the cadence the
    live page polls at.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The keyed write reads the batch several times (partitions touched,
        # keys, rows); keeping it for the call avoids re-running the batch's
        # stateful aggregation for each read.  Lost blocks are recomputed.
        batch = batch.persist()
        try:
            if isinstance(sink, RetainedLiveView):
                sink.apply(batch)
            else:
                sink.upsert(batch)
        finally:
            batch.unpersist()

    w = (stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint)
         .trigger(**(trigger or {"processingTime": "5 seconds"})))
    if query_name:
        w = w.queryName(query_name)
    return w.start()


def write_live_counts(counts: DataFrame, sink, checkpoint: str, trigger: dict | None = None,
                      query_name: str | None = None):
    """Start the update-mode stream of running counts (:func:`live_counts`) into a keyed sink."""
    return stream_upsert(counts, sink, checkpoint, trigger, query_name)


def add_live_counts(events: DataFrame, view: KeyedView, checkpoint: str, pair: bool = False, grain: str = "second",
                    trigger: dict | None = None):
    """Start the stream that adds each micro-batch's counts to ``view``, however late its events are.

    The checkpoint names the stream: the view skips batches of it that it already holds.
    """
    def add_batch(batch: DataFrame, batch_id: int) -> None:
        # Counted once for the list of touched minutes and for the write.
        counts = live_counts(batch, pair, grain=grain).persist()
        try:
            view.add(counts, checkpoint, batch_id)
        finally:
            counts.unpersist()

    return (events.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())
