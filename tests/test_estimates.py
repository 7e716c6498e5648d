"""Queries whose results are bounded rather than exact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from zipflow import jobs
from zipflow.sources.topic import topic_table
from zipflow.streaming.live import topic_events


def test_approx_distinct_viewers_within_error(spark, sf_small):
    exact = {(r.house_zipcode, r.day): r.viewers for r in jobs.distinct_viewers_daily(spark, sf_small).collect()}
    est = {(r.house_zipcode, r.day): r.viewers_est for r in jobs.approx_distinct_viewers_daily(spark, sf_small).collect()}
    assert exact.keys() == est.keys()
    for k, d in exact.items():
        assert abs(est[k] - d) <= max(2, 0.1 * d)


def test_live_view_within_lateness_bounds(spark, sf_small):
    got = {(r.house_zipcode, r.bucket_ts): r.views for r in jobs.live_zip_views_stream(spark, sf_small).collect()}
    ev = topic_events(topic_table(spark, f"{sf_small}/view_topic.parquet"))
    newest = ev.agg(F.max("event_ts")).first()[0]
    lo_edge = newest.replace(microsecond=0) - dt.timedelta(seconds=120)
    counts = (ev.withColumn("bucket_ts", F.date_trunc("second", "event_ts"))
              .where(F.col("bucket_ts") > F.lit(lo_edge))
              .groupBy("house_zipcode", "bucket_ts")
              .agg(F.count(F.lit(1)).alias("a"),
                   F.count(F.when(F.col("received") <= F.col("event_ts") + F.expr("INTERVAL 118 SECONDS"), 1)).alias("l"))
              .collect())
    bounds = {(r.house_zipcode, r.bucket_ts): (r.l, r.a) for r in counts}
    for k, (lo, hi) in bounds.items():
        if lo > 0:
            assert k in got
    for k, v in got.items():
        lo, hi = bounds[k]
        assert lo <= v <= hi


def test_weighted_zip_sample_defaults(spark, sf_small):
    s = jobs.weighted_zip_sample(spark, sf_small)
    assert s.count() == 100000
    assert s.select("draw_id").distinct().count() == 100000
