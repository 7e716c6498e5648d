"""Lookups on the count views: history, popularity, origins, live feed.

Each takes a view DataFrame (ZipViews ``house_zipcode, bucket_ts, views``
or PairViews with ``user_zipcode``) and returns a small DataFrame; an
unknown ZIP or an empty period gives no rows.  ZIP arguments are normalized
like event ZIPs first, so ``7030`` and ``07030`` ask the same question.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipflow.functions import bucket_key, clock_label, epoch_ms, normalize_zip
from zipflow.functions.times import as_datetime, period_end, period_of, ts_lit

SPANS = {"day": dt.timedelta(days=1), "week": dt.timedelta(days=7), "all": None}


def zip_arg(zipcode: str) -> F.Column:
    """A ZIP argument normalized like an event ZIP (literal, folded by Catalyst)."""
    return normalize_zip(F.lit(zipcode))


def in_bucket(col: str, start: dt.datetime, grain: str) -> F.Column:
    """``col`` lies in the bucket starting at ``start`` (half-open range)."""
    return (F.col(col) >= ts_lit(start)) & (F.col(col) < ts_lit(period_end(start, grain)))


def zip_history(view: DataFrame, zipcode: str) -> DataFrame:
    """One ZIP's full series as (epoch_ms, views), ascending."""
    return (view.where(F.col("house_zipcode") == zip_arg(zipcode))
            .select(epoch_ms("bucket_ts").alias("epoch_ms"), "views")
            .orderBy("epoch_ms"))


def history_range(view: DataFrame, zipcode: str, span: str = "week") -> DataFrame:
    """Cut one ZIP's series to its last day, last week or all of it.

    The window is counted back from the ZIP's newest point N and keeps
    [N - span, N], both ends inclusive.
    """
    if span not in SPANS:
        raise ValueError(f"span must be one of {sorted(SPANS)}")
    one = view.where(F.col("house_zipcode") == zip_arg(zipcode))
    if SPANS[span] is not None:
        # One ZIP has at most one row per hour, so its whole series fits one window.
        newest = F.max("bucket_ts").over(Window.partitionBy("house_zipcode"))
        secs = int(SPANS[span].total_seconds())
        one = one.withColumn("newest", newest).where(
            F.col("bucket_ts") >= F.col("newest") - F.make_dt_interval(secs=F.lit(secs)))
    return one.select(epoch_ms("bucket_ts").alias("epoch_ms"), "views").orderBy("epoch_ms")


def popular_zips(view: DataFrame, period: str | dt.datetime, grain: str) -> DataFrame:
    """All house ZIPs' counts in the hour or day containing ``period``."""
    start = period_of(period, grain)
    return view.where(in_bucket("bucket_ts", start, grain)).select("house_zipcode", "views")


def viewer_origins(pair_view: DataFrame, house_zip: str, period, grain: str) -> DataFrame:
    """Where one listing ZIP's views came from: user_zipcode, views."""
    start = period_of(period, grain)
    return (pair_view.where(in_bucket("bucket_ts", start, grain)
                            & (F.col("house_zipcode") == zip_arg(house_zip)))
            .select("user_zipcode", "views"))


def viewer_destinations(pair_view: DataFrame, user_zip: str, period, grain: str) -> DataFrame:
    """What users in one ZIP looked at: house_zipcode, views.  Null viewer ZIPs never match."""
    start = period_of(period, grain)
    return (pair_view.where(in_bucket("bucket_ts", start, grain)
                            & (F.col("user_zipcode") == zip_arg(user_zip)))
            .select("house_zipcode", "views"))


def time_series(view: DataFrame) -> DataFrame:
    """Each ZIP's points as one time-ordered list of (epoch_ms, views).

    The list has one element per non-empty bucket, so its size is bounded by
    the length of the history, not by the number of events.
    """
    pt = F.struct(epoch_ms("bucket_ts").alias("epoch_ms"), F.col("views").alias("views"))
    return view.groupBy("house_zipcode").agg(F.sort_array(F.collect_list(pt)).alias("points"))


def history_documents(daily_view: DataFrame, zipcode: str | None = None) -> DataFrame:
    """Daily history per ZIP as the history API's JSON document.

    ``{"jsonresponse":[{"zipcode":Z,"date":"yyyyMMdd","count":"C"},...]}``,
    elements in ascending date order, all values JSON strings.
    """
    v = daily_view if zipcode is None else daily_view.where(
        F.col("house_zipcode") == zip_arg(zipcode))
    item = F.struct(bucket_key("bucket_ts", "day").alias("k"),
                    F.col("house_zipcode").alias("zipcode"),
                    bucket_key("bucket_ts", "day").cast("string").alias("date"),
                    F.col("views").cast("string").alias("count"))
    docs = v.groupBy("house_zipcode").agg(F.sort_array(F.collect_list(item)).alias("items"))
    body = F.transform("items", lambda x: F.struct(x["zipcode"].alias("zipcode"),
                                                   x["date"].alias("date"),
                                                   x["count"].alias("count")))
    return docs.select("house_zipcode", F.to_json(F.struct(body.alias("jsonresponse"))).alias("json"))


def latest_rows(view: DataFrame, n: int = 20, zip_col: str = "house_zipcode") -> DataFrame:
    """Newest n rows overall, ties broken by ZIP (a top-k: plans as TakeOrderedAndProject)."""
    return view.orderBy(F.col("bucket_ts").desc(), F.col(zip_col).asc()).limit(n)


def expire_live_rows(view: DataFrame, as_of, ttl_seconds: int = 120) -> DataFrame:
    """Keep rows whose event second is strictly after ``as_of - ttl``."""
    cutoff = as_datetime(as_of) - dt.timedelta(seconds=ttl_seconds)
    return view.where(F.col("bucket_ts") > ts_lit(cutoff))


def live_feed(view: DataFrame, as_of, lookback_seconds: int = 5, n: int = 20) -> DataFrame:
    """Per-second rows from ``as_of - lookback`` to ``as_of`` (inclusive), newest first, top n."""
    end = as_datetime(as_of)
    start = end - dt.timedelta(seconds=lookback_seconds)
    recent = view.where(F.col("bucket_ts").between(ts_lit(start), ts_lit(end)))
    return (latest_rows(recent, n)
            .select("house_zipcode", "bucket_ts", clock_label("bucket_ts").alias("clock"), "views"))
