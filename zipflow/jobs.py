"""Job entry points: each reads the named tables from a folder and returns a DataFrame.

Every function takes ``(spark, data_dir, **parameters)``; ``data_dir`` holds
one Parquet table per name (``view_archive.parquet``, ``view_topic.parquet``,
``zip_states.parquet``, ...).  Batch lookups compute the count views from the
archive on the fly; in a deployment the same operators run on the stored
views instead (see :mod:`zipflow.operators.lookups`).

Jobs that write (keyed views, quarantine, streams) do so under a fresh
folder in the shared ``spark.checkpoint.dir`` and return what was stored.
Every entry point pins the session time zone to UTC: event times are UTC
wall-clock values.
"""

from __future__ import annotations

import datetime as dt
import re
import time
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipflow.functions import normalize_zip, parse_event_time
from zipflow.functions.times import as_datetime, default_period, period_of, time_prefix
from zipflow.operators import audience, geo, lookups, market, views
from zipflow.operators.lateness import late_line_counts as _late_line_counts
from zipflow.operators.parse import decode, in_period_prefilter, parse_events, quarantine_events
from zipflow.operators.publish import encode_messages, publish, read_published
from zipflow.plans.maintenance import (ViewSet, backfill_hourly, correct_late_hours, rebuild,
                                       refresh_daily, refresh_hourly, refresh_landed_hours)
from zipflow.sinks.period_files import read_period_files as _read_period_files
from zipflow.sinks.period_files import write_period_files as _write_period_files
from zipflow.sinks.store import materialize, new_work_dir
from zipflow.sources.archive import (compacted, read_archive_partitioned, read_archive_table,
                                     read_archive_text, tasks_for, write_archive_partitioned)
from zipflow.sources.archive import scan_previous_day as _scan_previous_day
from zipflow.sources.archive import scan_previous_hour as _scan_previous_hour
from zipflow.sources.files import read_table
from zipflow.sources.topic import topic_stream
from zipflow.streaming import archive as stream_archive
from zipflow.streaming import live

HOUR = "2025-03-10 13:00:00"
DAY = "2025-03-10"
HOURLY_AS_OF = "2025-03-10 14:20:00"
DAILY_AS_OF = "2025-03-11 06:00:00"
LISTING_ZIP = "14509"
VIEWER_ZIP = "7783"


def _utc(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive_table(_utc(spark), f"{data_dir.rstrip('/')}/view_archive.parquet")


def _events(spark: SparkSession, data_dir: str, prefix: str | None = None,
            zipcode: str | None = None) -> DataFrame:
    """Valid archive events; optional text prefilters that no matching line fails."""
    lines = _archive(spark, data_dir)
    if prefix is not None:
        lines = lines.where(in_period_prefilter(F.col("value"), prefix))
    if zipcode is not None:
        needle = zip_needle(zipcode)
        if needle:
            lines = lines.where(in_period_prefilter(F.col("value"), needle))
    return parse_events(lines)


def zip_needle(zipcode: str) -> str:
    """Text every raw line of a ZIP must contain: its normalized form without leading zeros.

    A raw ZIP that normalizes to Z is Z itself or Z with some leading zeros
    dropped (braced or not), so it always contains Z stripped of its zeros.
    """
    m = re.search(r"\{([0-9]+)\}", zipcode)
    u = m.group(1) if m else zipcode
    return (u.rjust(5, "0") if len(u) < 5 else u).lstrip("0")


def _period_events(spark, data_dir, period, grain, zipcode=None) -> DataFrame:
    start = period_of(period, grain)
    return _events(spark, data_dir, prefix=time_prefix(start, grain), zipcode=zipcode)


# ---------------------------------------------------------------- parsing

def parse_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive lines decoded into typed activity rows (valid lines only)."""
    return _events(spark, data_dir)


def quarantine_view_events(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Rejected archive lines with their reason, written to a quarantine table and read back."""
    rejects = quarantine_events(_archive(spark, data_dir),
                                keep=("msg_offset", "topic_partition", "archive_hour"),
                                strict=strict)
    vs = ViewSet(spark, new_work_dir(spark, "quarantine"))
    vs.write_quarantine(rejects, _archive(spark, data_dir).select("archive_hour").distinct())
    return vs.read_quarantine().select("msg_offset", "topic_partition", "value", "reason")


def zip_value_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw ZIP text of the archive and its normalized form."""
    d = decode(_archive(spark, data_dir))
    ok = d.where(F.col("_event").isNotNull())
    raw = ok.select(F.explode(F.array(F.col("_event.house.zipcode"),
                                      F.col("_event.user.zipcode"))).alias("raw"))
    return (raw.where(F.col("raw").isNotNull()).distinct()
            .select("raw", normalize_zip("raw").alias("normalized")))


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw timestamp text of the archive and the time it parses to."""
    d = decode(_archive(spark, data_dir))
    ok = d.where(F.col("_event").isNotNull())
    raw = ok.select(F.col("_event.timestamp").alias("raw")).where(F.col("raw").isNotNull())
    return raw.distinct().select("raw", parse_event_time("raw").alias("event_ts"))


# ---------------------------------------------------------------- count views

def zip_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per house ZIP and hour over the whole archive."""
    return views.count_zip_views(_events(spark, data_dir), "hour")


def zip_views_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per house ZIP and day over the whole archive."""
    return views.count_zip_views(_events(spark, data_dir), "day")


def pair_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per viewer ZIP, listing ZIP and hour."""
    return views.count_pair_views(_events(spark, data_dir), "hour")


def pair_views_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per viewer ZIP, listing ZIP and day."""
    return views.count_pair_views(_events(spark, data_dir), "day")


def export_zip_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly ZIP view in store layout (integer yyyyMMddHH keys)."""
    return views.export_zip_view(zip_views_hourly(spark, data_dir), "hour")


def export_pair_views_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pair view in store layout, columns bound by name."""
    return views.export_pair_view(pair_views_daily(spark, data_dir), "day")


def stored_hourly_rollup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored hourly ZIP view summed to days."""
    return views.stored_rollup_daily(read_table(_utc(spark), data_dir, "zip_hour_views"))


def stored_hour_keys_to_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored hourly ZIP view with hour keys as epoch milliseconds."""
    return views.stored_keys_to_epoch(read_table(_utc(spark), data_dir, "zip_hour_views"))


def price_band_views_daily(spark: SparkSession, data_dir: str, width: int = 100_000) -> DataFrame:
    """Views per listing ZIP, day and price band: which price range draws attention where."""
    return views.count_price_bands(_events(spark, data_dir), width)


def zip_views_weekly_growth(spark: SparkSession, data_dir: str, week_day: str = "SAT") -> DataFrame:
    """Week-over-week change of each listing ZIP's views."""
    return views.weekly_growth(zip_views_daily(spark, data_dir), week_day)


# ---------------------------------------------------------------- lookups

def zip_history_hourly(spark: SparkSession, data_dir: str, zipcode: str = LISTING_ZIP) -> DataFrame:
    """One house ZIP's hourly series (epoch_ms, views), ascending."""
    ev = _events(spark, data_dir, zipcode=zipcode)
    return lookups.zip_history(views.count_zip_views(ev, "hour"), zipcode)


def zip_history_daily(spark: SparkSession, data_dir: str, zipcode: str = LISTING_ZIP) -> DataFrame:
    """One house ZIP's daily series (epoch_ms, views), ascending."""
    ev = _events(spark, data_dir, zipcode=zipcode)
    return lookups.zip_history(views.count_zip_views(ev, "day"), zipcode)


def history_range(spark: SparkSession, data_dir: str, zipcode: str = LISTING_ZIP,
                  span: str = "week") -> DataFrame:
    """One ZIP's hourly series cut to its last day, week or all of it."""
    ev = _events(spark, data_dir, zipcode=zipcode)
    return lookups.history_range(views.count_zip_views(ev, "hour"), zipcode, span)


def zip_history_json(spark: SparkSession, data_dir: str, zipcode: str | None = None) -> DataFrame:
    """Each house ZIP's daily history as the history API's JSON document."""
    ev = _events(spark, data_dir, zipcode=zipcode)
    return lookups.history_documents(views.count_zip_views(ev, "day"), zipcode)


def zip_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each house ZIP's hourly series as one ordered list of points."""
    return lookups.time_series(views.count_zip_views(_events(spark, data_dir), "hour"))


def popular_zips_hourly(spark: SparkSession, data_dir: str, period: str = HOUR) -> DataFrame:
    """All house ZIPs' counts in one hour."""
    ev = _period_events(spark, data_dir, period, "hour")
    return lookups.popular_zips(views.count_zip_views(ev, "hour"), period, "hour")


def popular_zips_daily(spark: SparkSession, data_dir: str, period: str = DAY) -> DataFrame:
    """All house ZIPs' counts in one day."""
    ev = _period_events(spark, data_dir, period, "day")
    return lookups.popular_zips(views.count_zip_views(ev, "day"), period, "day")


def popular_zips_default_period(spark: SparkSession, data_dir: str,
                                as_of: str = "2025-03-10 15:20:00") -> DataFrame:
    """Counts for the hour the search form offers by default (two hours back)."""
    return popular_zips_hourly(spark, data_dir, default_period(as_of, "hour"))


def popular_zips_by_state_hourly(spark: SparkSession, data_dir: str, period: str = HOUR,
                                 state: str = "NJ") -> DataFrame:
    """One hour's counts for the house ZIPs of one state."""
    states = read_table(spark, data_dir, "zip_states")
    return geo.filter_by_state(popular_zips_hourly(spark, data_dir, period), "house_zipcode",
                               states, state)


def popular_zips_by_state_daily(spark: SparkSession, data_dir: str, period: str = DAY,
                                state: str = "NJ") -> DataFrame:
    """One day's counts for the house ZIPs of one state."""
    states = read_table(spark, data_dir, "zip_states")
    return geo.filter_by_state(popular_zips_daily(spark, data_dir, period), "house_zipcode",
                               states, state)


def state_map_values_hourly(spark: SparkSession, data_dir: str, state: str = "CT",
                            period: str = HOUR) -> DataFrame:
    """Every ZIP of a state with its count in one hour (null when none)."""
    states = read_table(spark, data_dir, "zip_states")
    return geo.state_map_values(popular_zips_hourly(spark, data_dir, period), states, state)


def state_map_values_daily(spark: SparkSession, data_dir: str, state: str = "CT",
                           period: str = DAY) -> DataFrame:
    """Every ZIP of a state with its count in one day (null when none)."""
    states = read_table(spark, data_dir, "zip_states")
    return geo.state_map_values(popular_zips_daily(spark, data_dir, period), states, state)


def viewer_origins_hourly(spark: SparkSession, data_dir: str, zipcode: str = LISTING_ZIP,
                          period: str = HOUR) -> DataFrame:
    """Views of one listing ZIP in one hour, per viewer ZIP."""
    ev = _period_events(spark, data_dir, period, "hour", zipcode)
    return lookups.viewer_origins(views.count_pair_views(ev, "hour"), zipcode, period, "hour")


def viewer_origins_daily(spark: SparkSession, data_dir: str, zipcode: str = LISTING_ZIP,
                         period: str = DAY) -> DataFrame:
    """Views of one listing ZIP in one day, per viewer ZIP."""
    ev = _period_events(spark, data_dir, period, "day", zipcode)
    return lookups.viewer_origins(views.count_pair_views(ev, "day"), zipcode, period, "day")


def viewer_origins_by_state_hourly(spark: SparkSession, data_dir: str, zipcode: str = LISTING_ZIP,
                                   hour: str = HOUR, state: str = "NY") -> DataFrame:
    """Hourly origins of one listing ZIP, limited to viewer ZIPs of one state."""
    states = read_table(spark, data_dir, "zip_states")
    return geo.filter_by_state(viewer_origins_hourly(spark, data_dir, zipcode, hour),
                               "user_zipcode", states, state)


def viewer_origins_by_state_daily(spark: SparkSession, data_dir: str, zipcode: str = LISTING_ZIP,
                                  day: str = DAY, state: str = "NY") -> DataFrame:
    """Daily origins of one listing ZIP, limited to viewer ZIPs of one state."""
    states = read_table(spark, data_dir, "zip_states")
    return geo.filter_by_state(viewer_origins_daily(spark, data_dir, zipcode, day),
                               "user_zipcode", states, state)


def viewer_destinations_hourly(spark: SparkSession, data_dir: str, zipcode: str = VIEWER_ZIP,
                               period: str = HOUR) -> DataFrame:
    """What viewers in one ZIP looked at in one hour, per listing ZIP."""
    ev = _period_events(spark, data_dir, period, "hour", zipcode)
    return lookups.viewer_destinations(views.count_pair_views(ev, "hour"), zipcode, period, "hour")


def viewer_destinations_daily(spark: SparkSession, data_dir: str, zipcode: str = VIEWER_ZIP,
                              period: str = DAY) -> DataFrame:
    """What viewers in one ZIP looked at in one day, per listing ZIP."""
    ev = _period_events(spark, data_dir, period, "day", zipcode)
    return lookups.viewer_destinations(views.count_pair_views(ev, "day"), zipcode, period, "day")


def state_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per state and day; ZIPs not in the dimension form the null state."""
    states = read_table(spark, data_dir, "zip_states")
    daily = views.count_zip_views(_events(spark, data_dir), "day")
    t = geo.state_totals(daily, states)
    return t.select("state", F.to_date("bucket_ts").alias("day"), "views")


def state_flows_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per day from viewer state to listing state (null: ZIP not in the dimension)."""
    states = read_table(spark, data_dir, "zip_states")
    pairs = views.count_pair_views(_events(spark, data_dir), "day")
    return geo.state_flows(pairs, states).select(
        "user_state", "house_state", F.to_date("bucket_ts").alias("day"), "views")


def top_origin_per_zip_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing ZIP and day, the viewer ZIP with the most views (ties: smallest)."""
    pairs = views.count_pair_views(_events(spark, data_dir), "day")
    t = audience.top_origin(pairs)
    return t.select("house_zipcode", F.to_date("bucket_ts").alias("day"), "user_zipcode", "views")


def distinct_viewers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user ids and all events per listing ZIP and day."""
    d = audience.distinct_viewers(_events(spark, data_dir), "day")
    return d.select("house_zipcode", F.to_date("bucket_ts").alias("day"), "viewers", "events")


def approx_distinct_viewers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct user ids per listing ZIP and day."""
    d = audience.approx_distinct_viewers(_events(spark, data_dir), "day")
    return d.select("house_zipcode", F.to_date("bucket_ts").alias("day"), "viewers_est")


def distinct_viewers_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct user ids per listing ZIP and week, merged from stored daily sketches."""
    daily = materialize(audience.viewer_sketches(_events(spark, data_dir), "day"), "viewer-sketches")
    weekly = audience.viewers_of_periods(daily, "week")
    return weekly.select("house_zipcode", F.to_date("bucket_ts").alias("week"), "viewers_est")


def co_viewed_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listing ZIP, the ten ZIPs whose viewers overlap most with its own."""
    return audience.co_viewed(_events(spark, data_dir))


def late_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per event hour, and how many were archived late or early."""
    return _late_line_counts(parse_events(_archive(spark, data_dir), keep=("archive_hour",)))


# ---------------------------------------------------------------- market

def monthly_views_with_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly views per listing ZIP beside that month's sales and home value."""
    monthly = views.count_zip_views(_events(spark, data_dir), "month")
    return market.monthly_views_with_market(monthly, read_table(spark, data_dir, "sales_wide"),
                                            read_table(spark, data_dir, "price_wide"))


def attach_home_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid event with its listing ZIP's home value in the event's month."""
    return market.attach_home_value(_events(spark, data_dir), read_table(spark, data_dir, "price_wide"))


def read_zip_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The searchable ZIP list: trimmed, padded, distinct."""
    return market.parse_zip_catalog(read_table(_utc(spark), data_dir, "zip_catalog"))


def read_period_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-period sales file lines as zipcode, period, value."""
    return market.parse_period_lines(read_table(_utc(spark), data_dir, "period_files"))


def _report_rejects(spark: SparkSession, wide: DataFrame, source: str) -> None:
    (market.wide_rejects(wide, source).coalesce(1).write.mode("overwrite")
     .parquet(new_work_dir(spark, f"rejected-{source}-zips")))


def unpivot_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide monthly sales as long rows, every count plus 1; repeated ZIPs reported."""
    wide = read_table(_utc(spark), data_dir, "sales_wide")
    _report_rejects(spark, wide, "sales")
    return market.unpivot_sales(wide)


def unpivot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide monthly home values as long rows, nulls kept; repeated ZIPs reported."""
    wide = read_table(_utc(spark), data_dir, "price_wide")
    _report_rejects(spark, wide, "prices")
    return market.unpivot_prices(wide)


def wide_market_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIPs on more than one row of either wide market table."""
    s = market.wide_rejects(read_table(_utc(spark), data_dir, "sales_wide"), "sales")
    p = market.wide_rejects(read_table(spark, data_dir, "price_wide"), "prices")
    return s.unionByName(p)


def zip_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct usable ZIPs of the sales table, ascending."""
    return market.zip_universe(read_table(_utc(spark), data_dir, "sales_wide"))


def sales_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period and ZIP: sales weight, share and cumulative range."""
    return market.sales_distribution(read_table(_utc(spark), data_dir, "sales_wide"))


def period_sales_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same distribution from the per-period sales files."""
    return market.period_sales_distribution(read_table(_utc(spark), data_dir, "period_files"))


def weighted_zip_sample(spark: SparkSession, data_dir: str, period: int = 84, n: int = 100000,
                        seed: int = 7) -> DataFrame:
    """n ZIPs drawn with replacement in proportion to one month's sales weights."""
    return market.weighted_sample(sales_distribution(spark, data_dir), period, n, seed)


def write_period_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long sales rows written as one ZIP-sorted TSV per period, then read back."""
    out = new_work_dir(spark, "period-files")
    _write_period_files(market.unpivot_sales(read_table(_utc(spark), data_dir, "sales_wide")), out)
    return _read_period_files(spark, out)


def home_value_period_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home values written as one ZIP-sorted TSV per month, then read back; months go by column position."""
    wide = market.months_by_position(read_table(_utc(spark), data_dir, "price_wide"), ignored=3)
    _report_rejects(spark, wide, "prices")
    out = new_work_dir(spark, "home-value-files")
    _write_period_files(market.unpivot_prices(wide), out)
    return _read_period_files(spark, out, "DOUBLE")


def publish_events_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events re-encoded as keyed wire messages, written to a folder and read back."""
    ev = parse_events(_archive(spark, data_dir), keep=("producer_key",))
    out = new_work_dir(spark, "published")
    publish(encode_messages(ev), fmt="json", path=out)
    return read_published(spark, out)


# ---------------------------------------------------------------- archive scans

def scan_previous_hour(spark: SparkSession, data_dir: str, as_of: str = HOURLY_AS_OF) -> DataFrame:
    """Archive lines of the clock hour before as_of, by folder."""
    return _scan_previous_hour(_archive(spark, data_dir), as_of).select(
        "msg_offset", "topic_partition", "value")


def scan_previous_day(spark: SparkSession, data_dir: str, as_of: str = DAILY_AS_OF) -> DataFrame:
    """Archive lines of the 24 folders of the day before as_of."""
    return _scan_previous_day(_archive(spark, data_dir), as_of).select(
        "msg_offset", "topic_partition", "archive_hour", "value")


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive rewritten by event hour, each message once; the new archive read back."""
    root = new_work_dir(spark, "compacted")
    archive = _archive(spark, data_dir)
    tasks = tasks_for(archive)
    write_archive_partitioned(compacted(archive, tasks), root, tasks=tasks)
    return read_archive_partitioned(spark, root).select(
        "topic_partition", "msg_offset", "producer_key", "archive_hour", "value")


# ---------------------------------------------------------------- view maintenance

def _view_set(spark: SparkSession, data_dir: str, seed: tuple[str, ...]) -> ViewSet:
    """A fresh view set; the named views start from the stored snapshots."""
    vs = ViewSet(spark, new_work_dir(spark, "views"))
    if "zip_hour" in seed:
        vs.zip_hourly.seed(read_table(spark, data_dir, "zip_hour_views"))
    if "pair_day" in seed:
        vs.pair_daily.seed(read_table(spark, data_dir, "pair_day_views"))
    return vs


def _labelled(vs: ViewSet, names: dict[str, str]) -> DataFrame:
    out = None
    for label, name in names.items():
        df = vs.view(name).read()
        if "user_zipcode" not in df.columns:
            df = df.withColumn("user_zipcode", F.lit(None).cast("string"))
        df = df.select(F.lit(label).alias("view"), "user_zipcode", "house_zipcode", "date", "count")
        out = df if out is None else out.unionByName(df)
    return out


def zip_hourly_refresh(spark: SparkSession, data_dir: str, as_of: str = HOURLY_AS_OF) -> DataFrame:
    """Refresh the previous hour of the stored hourly ZIP view; the whole view afterwards."""
    vs = _view_set(spark, data_dir, ("zip_hour",))
    refresh_hourly(_archive(spark, data_dir), vs, as_of, targets=("zip_hour",))
    return vs.zip_hourly.read()


def pair_hourly_refresh(spark: SparkSession, data_dir: str, as_of: str = HOURLY_AS_OF) -> DataFrame:
    """Refresh the previous hour of an (empty) hourly pair view."""
    vs = _view_set(spark, data_dir, ())
    refresh_hourly(_archive(spark, data_dir), vs, as_of, targets=("pair_hour",))
    return vs.pair_hourly.read()


def zip_daily_refresh(spark: SparkSession, data_dir: str, as_of: str = DAILY_AS_OF) -> DataFrame:
    """Refresh the previous day of an (empty) daily ZIP view."""
    vs = _view_set(spark, data_dir, ())
    refresh_daily(_archive(spark, data_dir), vs, as_of, targets=("zip_day",))
    return vs.zip_daily.read()


def pair_daily_refresh(spark: SparkSession, data_dir: str, as_of: str = DAILY_AS_OF) -> DataFrame:
    """Refresh the previous day of the stored daily pair view; the whole view afterwards."""
    vs = _view_set(spark, data_dir, ("pair_day",))
    refresh_daily(_archive(spark, data_dir), vs, as_of, targets=("pair_day",))
    return vs.pair_daily.read()


def refresh_hourly_views(spark: SparkSession, data_dir: str, as_of: str = HOURLY_AS_OF) -> DataFrame:
    """One run refreshing both hourly views from one read of the hour's folder."""
    vs = _view_set(spark, data_dir, ("zip_hour",))
    refresh_hourly(_archive(spark, data_dir), vs, as_of)
    return _labelled(vs, {"zip": "zip_hour", "pair": "pair_hour"})


def refresh_daily_views(spark: SparkSession, data_dir: str, as_of: str = DAILY_AS_OF) -> DataFrame:
    """One run refreshing both daily views for the previous day."""
    vs = _view_set(spark, data_dir, ("pair_day",))
    refresh_daily(_archive(spark, data_dir), vs, as_of)
    return _labelled(vs, {"zip": "zip_day", "pair": "pair_day"})


def zip_hourly_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the hourly ZIP view from the whole archive into the stored view."""
    vs = _view_set(spark, data_dir, ("zip_hour",))
    rebuild(_archive(spark, data_dir), vs, targets=("zip_hour",))
    return vs.zip_hourly.read()


def zip_daily_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the daily ZIP view from the whole archive."""
    vs = _view_set(spark, data_dir, ())
    rebuild(_archive(spark, data_dir), vs, targets=("zip_day",))
    return vs.zip_daily.read()


def pair_hourly_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the hourly pair view from the whole archive."""
    vs = _view_set(spark, data_dir, ())
    rebuild(_archive(spark, data_dir), vs, targets=("pair_hour",))
    return vs.pair_hourly.read()


def pair_daily_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the daily pair view from the whole archive into the stored view."""
    vs = _view_set(spark, data_dir, ("pair_day",))
    rebuild(_archive(spark, data_dir), vs, targets=("pair_day",))
    return vs.pair_daily.read()


def rebuild_all_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four views recomputed in one job from one read of the archive."""
    vs = _view_set(spark, data_dir, ("zip_hour", "pair_day"))
    rebuild(_archive(spark, data_dir), vs)
    return _labelled(vs, {"zip_hour": "zip_hour", "zip_day": "zip_day",
                          "pair_hour": "pair_hour", "pair_day": "pair_day"})


def backfill_hourly_range(spark: SparkSession, data_dir: str, first: str = "2025-03-01 00:00:00",
                          last: str = "2025-03-28 23:00:00", hours_per_batch: int = 168) -> DataFrame:
    """Hourly ZIP refresh for every hour of a range; the stored hourly view afterwards."""
    vs = _view_set(spark, data_dir, ("zip_hour",))
    backfill_hourly(_archive(spark, data_dir), vs, first, last, hours_per_batch)
    return vs.zip_hourly.read()


def late_views_correction(spark: SparkSession, data_dir: str, as_of: str = "2025-03-04 06:00:00") -> DataFrame:
    """Recount the hours that got late lines the day before; the stored hourly view afterwards."""
    vs = _view_set(spark, data_dir, ("zip_hour",))
    correct_late_hours(_archive(spark, data_dir), vs, as_of)
    return vs.zip_hourly.read()


# ---------------------------------------------------------------- streaming

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic copy in ``data_dir``, one file or a folder of part files, read as a stream of records.

    A stream takes a folder or a pattern but no single file; the bracket makes the name a pattern.
    """
    return topic_stream(_utc(spark), f"{data_dir}/view_topic.parque[t]")


ONCE = {"availableNow": True}
EVERY_5S = {"processingTime": "5 seconds"}


def _run(query) -> None:
    """Wait for a query started with ``availableNow`` to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run_caught_up(query) -> None:
    """Let a triggered query process everything available, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def read_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records decoded into activity rows by a stream, landed as Parquet and read back."""
    work = new_work_dir(spark, "topic-events")
    q = (live.topic_events(_topic(spark, data_dir)).writeStream.format("parquet")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(**ONCE).start(f"{work}/events"))
    _run(q)
    return spark.read.parquet(f"{work}/events")


def quarantine_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected topic records with their reason, from the stream's quarantine sink."""
    work = new_work_dir(spark, "topic-quarantine")
    _run(stream_archive.write_rejects(live.topic_rejects(_topic(spark, data_dir)),
                                      f"{work}/rejects", f"{work}/checkpoint", ONCE))
    return spark.read.parquet(f"{work}/rejects")


def archive_topic_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records landed as gzip text in event-hour folders; all lines read back."""
    work = new_work_dir(spark, "archive")
    _run(stream_archive.archive_topic(_topic(spark, data_dir), f"{work}/hourly",
                                      f"{work}/checkpoint", ONCE))
    return read_archive_text(spark, f"{work}/hourly").select("dt", "hr", "value")


def ingest_topic_to_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic in an archive by event hour, refresh the hours that got messages, and return both hourly views."""
    work = new_work_dir(spark, "ingest")
    vs = _view_set(spark, data_dir, ("zip_hour",))
    _run(stream_archive.archive_topic(_topic(spark, data_dir), f"{work}/hourly", f"{work}/checkpoint", ONCE))
    refresh_landed_hours(f"{work}/hourly", vs)
    return _labelled(vs, {"zip": "zip_hour", "pair": "pair_hour"})


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, unless the session chose a store.

    Live state grows with ZIPs x seconds; RocksDB spills it to local disk and
    checkpoints it incrementally.  A query's store is fixed when it starts.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    chosen = spark.conf.get(key, None)
    if not chosen:
        spark.conf.set(key, ROCKSDB)
    try:
        yield
    finally:
        if not chosen:
            spark.conf.unset(key)


def _live_history(spark, data_dir, pair=False, lateness=None, grain="second"):
    """Run the live counts over the whole topic into a fresh keyed view, and return it."""
    work = new_work_dir(spark, "live")
    sink = live.live_view(spark, f"{work}/view", pair=pair)
    events = live.topic_events(_topic(spark, data_dir))
    if lateness is None:
        _run_caught_up(live.add_live_counts(events, sink, f"{work}/checkpoint", pair, grain, EVERY_5S))
        return sink
    counts = live.live_counts(events, pair, lateness, grain)
    with _state_on_disk(spark):
        q = live.write_live_counts(counts, sink, f"{work}/checkpoint", EVERY_5S)
    _run_caught_up(q)
    return sink


def zip_views_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming views per house ZIP and event second (no lateness limit)."""
    return live.read_live_view(_live_history(spark, data_dir))


def pair_views_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming views per viewer ZIP, listing ZIP and event second."""
    return live.read_live_view(_live_history(spark, data_dir, pair=True))


def late_event_counts(spark: SparkSession, data_dir: str, lateness_seconds: int = 120) -> DataFrame:
    """Streaming per-second counts that keep events up to 120 s late and drop later ones."""
    return live.read_live_view(_live_history(spark, data_dir, lateness=lateness_seconds))


def live_trending_zips(spark: SparkSession, data_dir: str, minutes: int = 5, n: int = 10) -> DataFrame:
    """The most viewed listing ZIPs of the last five minutes, for each full minute of the topic."""
    return live.trending(live.read_live_view(_live_history(spark, data_dir, grain="minute")), minutes, n)


def live_zip_views_stream(spark: SparkSession, data_dir: str, lateness_seconds: int = 120,
                          ttl_seconds: int = 120) -> DataFrame:
    """The live job: per-second counts, 120 s lateness, a keyed view retained for 120 s."""
    work = new_work_dir(spark, "live-retained")
    sink = live.RetainedLiveView(spark, f"{work}/view", ttl_seconds)
    topic = _topic(spark, data_dir)
    counts = live.live_counts(live.topic_events(topic), False, lateness_seconds)
    with _state_on_disk(spark):
        q = live.write_live_counts(counts, sink, f"{work}/checkpoint", EVERY_5S)
    r = stream_archive.write_rejects(live.topic_rejects(_topic(spark, data_dir)),
                                     f"{work}/rejects", f"{work}/rejects-checkpoint", EVERY_5S)
    _run_caught_up(q)
    _run_caught_up(r)
    return sink.read()


def expire_live_rows(spark: SparkSession, data_dir: str, as_of: str = "2025-03-28 23:30:00",
                     ttl_seconds: int = 120) -> DataFrame:
    """Live per-second counts younger than ttl before as_of (by event time)."""
    since = as_datetime(as_of) - dt.timedelta(seconds=ttl_seconds)
    history = live.read_live_view(_live_history(spark, data_dir), since)
    return lookups.expire_live_rows(history, as_of, ttl_seconds)


def live_feed(spark: SparkSession, data_dir: str, as_of: str = "2025-03-28 23:00:02",
              lookback_seconds: int = 5, n: int = 20) -> DataFrame:
    """Per-second counts of the five seconds before as_of, newest first, at most n."""
    end = as_datetime(as_of)
    recent = live.read_live_view(_live_history(spark, data_dir), end - dt.timedelta(seconds=lookback_seconds), end)
    return lookups.live_feed(recent, as_of, lookback_seconds, n)


def latest_live_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The newest live per-second rows overall, ties broken by ZIP."""
    return lookups.latest_rows(live.newest_minutes(_live_history(spark, data_dir), n), n)


def _poll_feed(sink, n: int, poll: int) -> DataFrame | None:
    """Read the feed once; nothing before the first batch has landed."""
    view = sink.read()
    newest = view.agg(F.max("bucket_ts")).first()[0]
    if newest is None:
        return None
    return lookups.live_feed(view, newest, 5, n).withColumn("poll", F.lit(poll)).checkpoint()


def live_feed_polling(spark: SparkSession, data_dir: str, polls: int = 3,
                      interval_seconds: float = 5.0, n: int = 20,
                      max_wait_seconds: float = 300.0) -> DataFrame:
    """Serve the live feed every few seconds while the live stream runs.

    The stream runs with a processing-time trigger; every ``interval`` the
    feed is read from the keyed live view at the newest second seen so far
    (the stream's "now").  Polls before the first micro-batch has landed find
    no view and are not counted; after ``polls`` served feeds the stream
    finishes its current batch and stops.  Fewer polls than asked for within
    ``max_wait_seconds`` are an error, never a shorter result.
    Returns each served poll's rows with its number.
    """
    work = new_work_dir(spark, "live-polling")
    sink = live.RetainedLiveView(spark, f"{work}/view", 120)
    counts = live.live_counts(live.topic_events(_topic(spark, data_dir)), False, 120)
    with _state_on_disk(spark):
        q = live.write_live_counts(counts, sink, f"{work}/checkpoint",
                                   {"processingTime": f"{max(1, int(interval_seconds))} seconds"})
    feeds = []
    deadline = time.monotonic() + max_wait_seconds
    try:
        while len(feeds) < polls:
            if time.monotonic() > deadline:
                raise TimeoutError(f"served {len(feeds)} of {polls} polls in {max_wait_seconds} s")
            time.sleep(interval_seconds)
            if q.exception() is not None:
                raise q.exception()
            feed = _poll_feed(sink, n, len(feeds))
            if feed is not None:
                feeds.append(feed)
    finally:
        if q.isActive:
            q.processAllAvailable()
        q.stop()
    if not feeds:
        return spark.createDataFrame([], "house_zipcode string, bucket_ts timestamp, clock string, "
                                         "views bigint, poll int")
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out
