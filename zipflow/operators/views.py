"""Counting views per house ZIP and per viewer-to-listing ZIP pair.

Counts are plain ``count(*)``: repeated events all count, empty buckets have
no row, and nothing is made distinct.  The aggregate runs as partial
(map-side) plus final hash aggregation, so a very hot ZIP costs one row per
map task in the shuffle, not one row per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipflow.functions import bucket_key, key_to_epoch_ms, truncate


def count_zip_views(events: DataFrame, grain: str) -> DataFrame:
    """house_zipcode, bucket_ts, views: valid events per house ZIP and bucket."""
    return (events.groupBy("house_zipcode", truncate("event_ts", grain).alias("bucket_ts"))
            .agg(F.count(F.lit(1)).alias("views")))


def count_pair_views(events: DataFrame, grain: str) -> DataFrame:
    """user_zipcode, house_zipcode, bucket_ts, views per viewer ZIP, listing ZIP and bucket.

    A missing viewer ZIP is its own (null) group, so that summing over viewer
    ZIPs gives the house-ZIP counts exactly.
    """
    return (events.groupBy("user_zipcode", "house_zipcode",
                           truncate("event_ts", grain).alias("bucket_ts"))
            .agg(F.count(F.lit(1)).alias("views")))


def count_price_bands(events: DataFrame, width: int = 100_000) -> DataFrame:
    """Views per house ZIP, day and price band; ``price_from`` is where the band starts, null without a price."""
    band = F.col("price") - F.pmod("price", F.lit(width).cast("bigint"))
    return (events.groupBy("house_zipcode", F.to_date("event_ts").alias("day"), band.alias("price_from"))
            .agg(F.count(F.lit(1)).alias("views")))


def weekly_growth(daily: DataFrame, week_day: str = "SAT") -> DataFrame:
    """Each ZIP's views per week beside those of the week before; weeks start on ``week_day``.

    A week counts for its own row and as the previous week of the next one, so
    both come from one sum.  Weeks nobody viewed anything in have no rows, and
    give no previous views.
    """
    start = F.date_sub(F.next_day(F.to_date("bucket_ts"), week_day), 7)
    weekly = daily.groupBy("house_zipcode", start.alias("week")).agg(F.sum("views").alias("n"))
    none = F.lit(0).cast("bigint")
    both = weekly.select("house_zipcode", F.inline(F.array(
        F.struct(F.col("week").alias("week_start"), F.col("n").alias("views"), none.alias("previous")),
        F.struct(F.date_add("week", 7).alias("week_start"), none.alias("views"), F.col("n").alias("previous")))))
    # Sums over a week's ZIPs tell whether anything was viewed at all.
    week = Window.partitionBy("week_start")
    summed = (both.groupBy("house_zipcode", "week_start")
              .agg(F.sum("views").alias("views"), F.sum("previous").alias("previous"))
              .withColumn("now", F.sum("views").over(week)).withColumn("before", F.sum("previous").over(week)))
    change = F.col("views") - F.col("previous_views")
    return (summed.where(F.col("now") > 0)
            .select("house_zipcode", "week_start", "views", F.when(F.col("before") > 0, F.col("previous")).alias("previous_views"))
            .select("*", change.alias("change"),
                    F.when(F.col("previous_views") != 0, change / F.col("previous_views")).alias("growth")))


def roll_up(view: DataFrame, grain: str) -> DataFrame:
    """Re-bucket a finer view (hour -> day) by summing; keeps the view's key columns."""
    keys = [c for c in view.columns if c not in ("bucket_ts", "views")]
    return (view.groupBy(*keys, truncate("bucket_ts", grain).alias("bucket_ts"))
            .agg(F.sum("views").alias("views")))


def drop_user(view: DataFrame) -> DataFrame:
    """Pair view -> ZIP view of the same grain (sum over viewer ZIPs)."""
    return view.groupBy("house_zipcode", "bucket_ts").agg(F.sum("views").alias("views"))


def export_zip_view(view: DataFrame, grain: str) -> DataFrame:
    """Store layout of a ZIP view: house_zipcode, date (integer key), count."""
    return view.select("house_zipcode", bucket_key("bucket_ts", grain).alias("date"),
                       F.col("views").alias("count"))


def export_pair_view(view: DataFrame, grain: str) -> DataFrame:
    """Store layout of a pair view, bound by name: user_zipcode, date, house_zipcode, count."""
    return view.select("user_zipcode", bucket_key("bucket_ts", grain).alias("date"),
                       "house_zipcode", F.col("views").alias("count"))


def stored_rollup_daily(stored_hourly: DataFrame) -> DataFrame:
    """Stored hourly rows (date yyyyMMddHH) summed per ZIP and day (date yyyyMMdd)."""
    day = F.floor(F.col("date") / 100).cast("int")
    return stored_hourly.groupBy("house_zipcode", day.alias("date")).agg(
        F.sum("count").alias("count"))


def stored_keys_to_epoch(stored_hourly: DataFrame) -> DataFrame:
    """Stored hourly rows with the hour key as epoch milliseconds."""
    return stored_hourly.select("house_zipcode", key_to_epoch_ms("date", "hour").alias("epoch_ms"),
                                F.col("count").alias("views"))
