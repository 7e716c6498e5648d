"""View maintenance: hourly and daily refreshes, full rebuilds, backfills.

Every job reads archive lines once.  One pass decodes each line and, in the
same aggregation, counts valid lines per (viewer ZIP, listing ZIP, bucket)
and groups rejected lines by identity.  That result is far smaller than the
input; it is checkpointed once in the shared checkpoint folder, and both the
views and the quarantine are taken from it, so the JSON is never parsed
twice.  Lines are counted at the finest grain that the requested views need;
coarser views are aggregates of it, not new scans.

A refresh counts only lines whose event time falls in the period it
refreshes and that were archived in that period's folders; valid lines of
other periods are ignored (``late_line_counts`` reports them).  Writes are
keyed (:class:`zipflow.sinks.store.KeyedView`), so every job is safe to rerun.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipflow.functions import truncate
from zipflow.functions.times import archive_folder, as_datetime, period_of, previous_period, ts_lit
from zipflow.operators.parse import classify, parse_events
from zipflow.operators.views import count_zip_views, drop_user, export_pair_view, export_zip_view, roll_up
from zipflow.schemas import FOLDER_INDEX, PAIR_EXPORT, QUARANTINE, ZIP_EXPORT
from zipflow.sinks.store import KeyedView, path_exists, scratch_root, subfolders
from zipflow.sources.archive import day_hours, read_archive_text, scan_hours
from zipflow.streaming.archive import landed_hours


class ViewSet:
    """The four keyed views and the quarantine under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        zk = ["house_zipcode", "date"]
        pk = ["user_zipcode", "date", "house_zipcode"]
        # The hourly ZIP view is small: one folder per day (yyyyMMdd from the hour key).
        by_day_of_hour = ("day", F.floor(F.col("date") / 100))
        # Pairs are many: one folder per hour, so that a refresh rewrites no other hour.
        by_hour = ("hour", F.col("date"))
        by_day = ("day", F.col("date"))
        self.zip_hourly = KeyedView(spark, f"{self.root}/zip_hourly", ZIP_EXPORT, zk, by_day_of_hour)
        self.zip_daily = KeyedView(spark, f"{self.root}/zip_daily", ZIP_EXPORT, zk, by_day)
        self.pair_hourly = KeyedView(spark, f"{self.root}/pair_hourly", PAIR_EXPORT, pk, by_hour)
        self.pair_daily = KeyedView(spark, f"{self.root}/pair_daily", PAIR_EXPORT, pk, by_day)
        by_archive_day = ("day", F.regexp_replace(F.substring("archive_hour", 1, 10), "/", ""))
        self.quarantine = KeyedView(spark, f"{self.root}/quarantine", QUARANTINE, ["archive_hour"], by_archive_day)
        self.folder_index = KeyedView(spark, f"{self.root}/folder_index", FOLDER_INDEX, ["archive_hour", "event_hour"],
                                      by_archive_day)

    def period_views(self, name: str, period, grain: str) -> DataFrame:
        """One period of a stored view in lookup form (``bucket_ts``, ``views``).

        Reads only the folder holding the period, so a lookup on the
        stored views costs one partition, not the history.
        """
        start = period_of(period, grain)
        folder = "%Y%m%d%H" if name == "pair_hour" else "%Y%m%d"
        stored = self.view(name).read_partitions([int(start.strftime(folder))])
        fmt, key = ("yyyyMMddHH", "%Y%m%d%H") if grain == "hour" else ("yyyyMMdd", "%Y%m%d")
        rows = stored.where(F.col("date") == int(start.strftime(key)))
        keys = [c for c in ("user_zipcode", "house_zipcode") if c in rows.columns]
        return rows.select(*keys, F.to_timestamp(F.col("date").cast("string"), fmt).alias("bucket_ts"),
                           F.col("count").alias("views"))

    def view(self, name: str) -> KeyedView:
        return {"zip_hour": self.zip_hourly, "zip_day": self.zip_daily,
                "pair_hour": self.pair_hourly, "pair_day": self.pair_daily}[name]

    def write_quarantine(self, rejects: DataFrame, hours: DataFrame) -> None:
        """Replace the quarantined lines of every archive hour in ``hours`` (``archive_hour``).

        Keyed by archive hour and stored one folder per archive day, so a rerun
        over the same folders gives the same quarantine.  Each hour also gets a
        row without a reason, which says that it was read: an hour whose lines
        are all valid now loses the rejects it had before.
        """
        read = hours.select(*[F.col(f.name) if f.name == "archive_hour" else F.lit(None).cast(f.dataType).alias(f.name)
                              for f in QUARANTINE])
        self.quarantine.upsert(rejects.select(*QUARANTINE.fieldNames()).unionByName(read))

    def index_folders(self, archive: DataFrame, until) -> int:
        """Note which event hours the folders before ``until`` hold, for those not noted yet; returns their number.

        Folders are closed once their hour is over, so each is read for this only once.
        """
        end = archive_folder(period_of(until, "hour"))
        last = self.folder_index.read().agg(F.max("archive_hour")).first()[0]
        lines = archive.where((F.col("archive_hour") < end) & (F.col("archive_hour") > (last or "")))
        if last and "dt" in archive.columns:
            lines = lines.where(F.col("dt") >= last[:10].replace("/", "-"))
        found = (classify(lines, keep=("archive_hour",))
                 .select("archive_hour", F.when(F.col("reason").isNull(), truncate("event_ts", "hour")).alias("event_hour"))
                 .distinct())
        scratch_root(self.spark)
        found = found.checkpoint()
        self.folder_index.upsert(found)
        return found.select("archive_hour").distinct().count()

    def late_hours(self, as_of) -> DataFrame:
        """``event_hour`` of the hours before ``as_of`` that got lines in another hour's folder the day before."""
        day = [archive_folder(h) for h in day_hours(previous_period(as_of, "day"))]
        return self.folder_index.read().where(
            F.col("archive_hour").isin(day) & (F.date_format("event_hour", "yyyy/MM/dd/HH") != F.col("archive_hour"))
            & (F.col("event_hour") < ts_lit(period_of(as_of, "hour")))).select("event_hour").distinct()

    def folders_of_late_hours(self, as_of) -> list[dt.datetime]:
        """The archive folders that hold lines of any of these hours."""
        held = self.folder_index.read().join(self.late_hours(as_of), "event_hour", "left_semi")
        return [dt.datetime.strptime(r[0], "%Y/%m/%d/%H") for r in held.select("archive_hour").distinct().collect()]

    def read_quarantine(self) -> DataFrame:
        return self.quarantine.read().where(F.col("reason").isNotNull())


@dataclass
class Pass:
    """Result of one pass over archive lines."""

    counts: DataFrame   # [user_zipcode,] house_zipcode, bucket_ts, views
    rejects: DataFrame  # msg_offset, topic_partition, archive_hour, value, reason


def count_and_quarantine(lines: DataFrame, grain: str, same_folder: bool, by_viewer: bool = True) -> Pass:
    """Count valid lines per listing ZIP and bucket, and collect rejects, in one pass.

    ``by_viewer`` also tells viewer ZIPs apart, which pair views need.
    ``same_folder`` keeps only valid lines archived in their event hour's
    folder, as a period refresh must.
    """
    c = classify(lines, keep=("msg_offset", "topic_partition", "archive_hour"))
    ok = F.col("reason").isNull()
    if same_folder:
        ok = ok & (F.date_format("event_ts", "yyyy/MM/dd/HH") == F.col("archive_hour"))
    bad = F.col("reason").isNotNull()
    keyed = c.where(ok | bad).select(
        "reason",
        *([F.when(ok, F.col("user_zipcode")).alias("user_zipcode")] if by_viewer else []),
        F.when(ok, F.col("house_zipcode")).alias("house_zipcode"),
        F.when(ok, truncate("event_ts", grain)).alias("bucket_ts"),
        F.when(bad, F.col("msg_offset")).alias("msg_offset"),
        F.when(bad, F.col("topic_partition")).alias("topic_partition"),
        F.when(bad, F.col("archive_hour")).alias("archive_hour"),
        F.when(bad, F.col("value")).alias("value"),
        # Copies of one rejected line are grouped per input split, so the
        # re-expansion below never lists more rows than one split held.
        F.when(bad, F.spark_partition_id()).alias("_split"))
    scratch_root(lines.sparkSession)
    agg = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    counts = agg.where(F.col("reason").isNull()).select(
        *(["user_zipcode"] if by_viewer else []), "house_zipcode", "bucket_ts", F.col("n").alias("views"))
    rejects = (agg.where(F.col("reason").isNotNull())
               .select("msg_offset", "topic_partition", "archive_hour", "value", "reason",
                       F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("_copy"))
               .drop("_copy"))
    return Pass(counts, rejects)


def _needs_viewers(targets) -> bool:
    return any(t.startswith("pair") for t in targets)


def _folders(views: ViewSet, hours: list[dt.datetime]) -> DataFrame:
    return views.spark.createDataFrame([(archive_folder(h),) for h in hours], "archive_hour string")


def _fail_on_rejects(p: Pass, strict: bool) -> None:
    if strict and p.rejects.limit(1).count() > 0:
        first = p.rejects.select("reason", "archive_hour").first()
        raise ValueError(f"rejected view lines in the archive (first: {first.reason} "
                         f"in {first.archive_hour}); rerun without strict to quarantine them")


def refresh_hours(archive: DataFrame, views: ViewSet, hours: list[dt.datetime],
                  targets=("zip_hour", "pair_hour"), strict: bool = False) -> None:
    """Refresh the hourly views for the given hours from their own folders."""
    p = count_and_quarantine(scan_hours(archive, hours), "hour", True, _needs_viewers(targets))
    _fail_on_rejects(p, strict)
    views.write_quarantine(p.rejects, _folders(views, hours))
    if "pair_hour" in targets:
        views.pair_hourly.upsert(export_pair_view(p.counts, "hour"))
    if "zip_hour" in targets:
        views.zip_hourly.upsert(export_zip_view(drop_user(p.counts), "hour"))


def refresh_hourly(archive: DataFrame, views: ViewSet, as_of,
                   targets=("zip_hour", "pair_hour"), strict: bool = False) -> dt.datetime:
    """Refresh the clock hour before ``as_of``; returns that hour."""
    hour = previous_period(as_of, "hour")
    refresh_hours(archive, views, [hour], targets, strict)
    return hour


def refresh_daily(archive: DataFrame, views: ViewSet, as_of,
                  targets=("zip_day", "pair_day"), strict: bool = False) -> dt.datetime:
    """Refresh the calendar day before ``as_of``'s day from its 24 folders; returns the day."""
    day = previous_period(as_of, "day")
    lines = scan_hours(archive, day_hours(day))
    p = count_and_quarantine(lines, "day", False, _needs_viewers(targets))
    _fail_on_rejects(p, strict)
    views.write_quarantine(p.rejects, _folders(views, day_hours(day)))
    counts = p.counts.where(F.col("bucket_ts") == ts_lit(day))
    if "pair_day" in targets:
        views.pair_daily.upsert(export_pair_view(counts, "day"))
    if "zip_day" in targets:
        views.zip_daily.upsert(export_zip_view(drop_user(counts), "day"))
    return day


def rebuild(archive: DataFrame, views: ViewSet,
            targets=("zip_hour", "zip_day", "pair_hour", "pair_day"), strict: bool = False) -> None:
    """Recompute the views from every archive line, whatever its folder.

    Lines are counted once, at the finest grain that ``targets`` need; all
    views are sums of these counts.  Writing a view reads its new rows several
    times, so each sum is checkpointed.  Stored keys the archive lacks stay.
    """
    grain = "hour" if any(t.endswith("hour") for t in targets) else "day"
    p = count_and_quarantine(archive, grain, False, _needs_viewers(targets))
    _fail_on_rejects(p, strict)
    views.write_quarantine(p.rejects, archive.select("archive_hour").distinct())
    if "pair_hour" in targets:
        views.pair_hourly.upsert(export_pair_view(p.counts, "hour"))
    if "pair_day" in targets:
        by_day = roll_up(p.counts, "day").checkpoint() if grain == "hour" else p.counts
        views.pair_daily.upsert(export_pair_view(by_day, "day"))
    if "zip_hour" in targets or "zip_day" in targets:
        by_zip = drop_user(p.counts).checkpoint()
        if "zip_hour" in targets:
            views.zip_hourly.upsert(export_zip_view(by_zip, "hour"))
        if "zip_day" in targets:
            by_day = roll_up(by_zip, "day") if grain == "hour" else by_zip
            views.zip_daily.upsert(export_zip_view(by_day, "day"))


def correct_late_hours(archive: DataFrame, views: ViewSet, as_of) -> None:
    """Recount the hours whose lines arrived in another hour's folder the day before ``as_of``.

    A refresh counts an hour from its own folder and so misses what arrives
    later.  Each hour that got such lines is counted anew and written by key into the
    hourly ZIP view.  An index of event hours by folder, kept beside the views, tells which
    folders before ``as_of`` to read; the archive's other folders stay closed.
    """
    now = period_of(as_of, "hour")
    views.index_folders(archive, now)
    folders = [h for h in views.folders_of_late_hours(as_of) if h < now]
    if folders:
        events = parse_events(scan_hours(archive, folders))
        late = views.late_hours(as_of).withColumnRenamed("event_hour", "bucket_ts")
        counts = count_zip_views(events, "hour").join(late, "bucket_ts", "left_semi")
        views.zip_hourly.upsert(export_zip_view(counts, "hour").checkpoint())


def refresh_landed_hours(root: str, views: ViewSet, targets=("zip_hour", "pair_hour")) -> list[dt.datetime]:
    """Refresh the hours that an archive at ``root`` got messages of since the last call; returns them.

    The archive files messages by event hour, so an hour is counted whole from its
    own folder, however late its messages are.  The last batch covered is noted after the
    keyed writes: a run that stops before that is repeated and gives the same views.
    """
    spark = views.spark
    log = f"{views.root}/_refreshed_batches"
    done = max((int(n) for n in subfolders(spark, log) if path_exists(spark, f"{log}/{n}/_SUCCESS")), default=-1)
    hours, last = landed_hours(spark, root, done)
    if hours:
        refresh_hours(read_archive_text(spark, root), views, hours, targets)
        spark.createDataFrame([(last,)], "batch long").coalesce(1).write.mode("overwrite").json(f"{log}/{last}")
    return hours


def hour_range(first, last) -> list[dt.datetime]:
    """Every clock hour from ``first`` to ``last``, both included."""
    h = as_datetime(first).replace(minute=0, second=0, microsecond=0)
    end = as_datetime(last)
    out = []
    while h <= end:
        out.append(h)
        h += dt.timedelta(hours=1)
    return out


def backfill_hourly(archive: DataFrame, views: ViewSet, first, last,
                    hours_per_batch: int = 168, targets=("zip_hour",)) -> list[dt.datetime]:
    """Run the hourly refresh for every hour of a range, resumably.

    Each hour is refreshed from its own folder and written by key into its
    own partition of the view, exactly as the scheduled refresh does; hours
    are handed to Spark ``hours_per_batch`` at a time (1 gives one job per
    hour), since refreshes of different hours touch disjoint keys.  A log of
    finished hours is appended after each batch's keyed write, so a restart
    skips finished hours.  Returns the hours refreshed by this call.
    """
    spark = views.spark
    log = f"{views.root}/_backfill_done"
    done: set[str] = set()
    if path_exists(spark, log):
        done = {r.hour for r in spark.read.schema("hour string").json(log).collect()}
    todo = [h for h in hour_range(first, last) if archive_folder(h) not in done]
    for i in range(0, len(todo), hours_per_batch):
        batch = todo[i:i + hours_per_batch]
        refresh_hours(archive, views, batch, targets)
        (spark.createDataFrame([(archive_folder(h),) for h in batch], "hour string")
         .coalesce(1).write.mode("append").json(log))
    return todo
