"""Viewers shared between ZIPs, viewers of longer periods, and reads of the newest live rows."""

import datetime as dt

from pyspark.sql import functions as F

from zipflow.operators import audience, lookups
from zipflow.streaming import live

EVENT = "house_zipcode string, user_id string, event_ts timestamp"
DAY = dt.datetime(2025, 3, 3)


def test_co_viewed_zips(spark):
    seen = {"a": ["1", "2", "3"], "b": ["1", "2", "9"], "c": ["3"], "d": ["1", "2", "3", "9"], "e": ["7"]}
    rows = [(z, u, DAY) for z, users in seen.items() for u in users] * 2 + [("a", None, DAY), ("e", None, DAY)]
    events = spark.createDataFrame(rows, EVENT)
    expected = [("a", 1, "d", 3, 3 / 4), ("a", 2, "b", 2, 1 / 2), ("b", 1, "d", 3, 3 / 4), ("b", 2, "a", 2, 1 / 2),
                ("c", 1, "a", 1, 1 / 3), ("c", 2, "d", 1, 1 / 4), ("d", 1, "a", 3, 3 / 4), ("d", 2, "b", 3, 3 / 4)]
    for slice_size in (1, 2, 64):
        assert sorted(map(tuple, audience.co_viewed(events, n=2, slice_size=slice_size).collect())) == expected


def test_pairs_of_zips_are_made_without_interpreted_functions(spark):
    """Every pair of a viewer's ZIPs passes here, so a function called for each element costs more than counting it."""
    seen = {"u": ["c", "a", "b", None, "a"], "v": ["b", "c"], "": ["a", "c"], "w": [None], "x": ["d"], None: ["a", "d"]}
    events = spark.createDataFrame([(z, u, DAY) for u, zips in seen.items() for z in zips], EVENT)
    for slice_size in (1, 2, 64):
        found = audience.co_viewed(events, slice_size=slice_size)
        assert "lambda" not in found._jdf.queryExecution().optimizedPlan().toString()
        assert sorted(map(tuple, found.collect())) == [
            ("a", 1, "c", 2, 2 / 3), ("a", 2, "b", 1, 1 / 3), ("b", 1, "c", 2, 2 / 3), ("b", 2, "a", 1, 1 / 3),
            ("c", 1, "a", 2, 2 / 3), ("c", 2, "b", 2, 2 / 3)]


def test_a_busy_viewer_is_spread_over_tasks(spark):
    zips = spark.range(1000).select(F.format_string("%05d", "id").alias("house_zipcode"), F.lit("bot").alias("user_id"),
                                    F.lit(DAY).alias("event_ts"))
    found = audience.co_viewed(zips, n=1)
    assert found.agg(F.count("*"), F.min("overlap"), F.max("other_zipcode")).first()[:] == (1000, 1.0, "00001")


def test_weekly_viewers_from_daily_sketches(spark):
    # 3,000 viewers on each of seven days, a third of them new every day.
    events = spark.range(21_000).select(
        F.lit("07030").alias("house_zipcode"), (F.col("id") % 3000 + F.floor(F.col("id") / 3000) * 1000).cast("string").alias("user_id"),
        (F.lit(DAY) + F.make_dt_interval(days=F.floor(F.col("id") / 3000).cast("int"))).alias("event_ts"))
    daily = audience.viewer_sketches(events)
    assert daily.count() == 7
    week, = audience.viewers_of_periods(daily, "week").collect()
    assert week["bucket_ts"] == DAY and abs(week["viewers_est"] - 9000) < 900


def test_newest_rows_come_from_the_newest_minutes(spark, tmp_dir):
    view = live.live_view(spark, f"{tmp_dir}/view")
    view.upsert(spark.createDataFrame([(f"{z:05d}", DAY + dt.timedelta(minutes=m), 1) for m in range(30) for z in range(4)],
                                      live.ZIP_LIVE))
    newest = live.newest_minutes(view, 10)
    assert {f.split("minute=")[1].split("/")[0] for f in newest.inputFiles()} == {f"2025030300{m}" for m in range(26, 30)}
    found = [(r["house_zipcode"], r["bucket_ts"].minute) for r in lookups.latest_rows(newest, 6).collect()]
    assert found == [("00000", 29), ("00001", 29), ("00002", 29), ("00003", 29), ("00000", 28), ("00001", 28)]
    assert live.newest_minutes(view, 1000).count() == 120
    assert live.newest_minutes(live.live_view(spark, f"{tmp_dir}/none"), 5).count() == 0
