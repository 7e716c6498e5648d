"""Streams: counts across batches and restarts, lateness, retention, archiving."""

from __future__ import annotations

import datetime as dt
import os


from zipflow.schemas import TOPIC_RECORD
from zipflow.plans.maintenance import ViewSet, refresh_landed_hours
from zipflow.schemas import ZIP_EXPORT
from zipflow.sources.archive import read_archive_text
from zipflow.sources.topic import topic_stream
from zipflow.streaming import archive as stream_archive
from zipflow.streaming import live

ONCE = {"availableNow": True}
EPOCH = dt.datetime(1970, 1, 1)


def _record(offset, event_s, house="7030", received_s=None):
    t = EPOCH + dt.timedelta(seconds=event_s)
    # Made-up topic message for the test.
    value = ('{"timestamp": "%s", "user": {"id": "1", "zipcode": "10001"}, '
             '"house": {"zipcode": "%s", "price": "1"}}' % (t.strftime("%Y%m%d-%H%M%S"), house))
    rec = EPOCH + dt.timedelta(seconds=received_s if received_s is not None else event_s)
    return (offset, 0, b"1", value.encode(), "listing-views", rec, 0)


def _add_file(spark, src, name, records):
    df = spark.createDataFrame(records, TOPIC_RECORD)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(src, "_staging_" + name))
    part = [f for f in os.listdir(os.path.join(src, "_staging_" + name)) if f.endswith(".parquet")][0]
    os.rename(os.path.join(src, "_staging_" + name, part), os.path.join(src, name + ".parquet"))


def _counts(view):
    return {(r.house_zipcode, int((r.bucket_ts - EPOCH).total_seconds())): r.views
            for r in view.read().collect()}


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_late_events_across_runs(spark, tmp_dir):
    src = os.path.join(tmp_dir, "topic")
    os.makedirs(src)
    sink = live.live_view(spark, os.path.join(tmp_dir, "view"))
    ckpt = os.path.join(tmp_dir, "ckpt")
    opts = {"pathGlobFilter": "*.parquet"}

    def run():
        events = live.topic_events(topic_stream(spark, src, "parquet", opts))
        _run(live.write_live_counts(live.live_counts(events, lateness_seconds=120), sink, ckpt, ONCE))

    _add_file(spark, src, "a", [_record(0, 1000), _record(1, 1000)])
    run()
    assert _counts(sink) == {("07030", 1000): 2}
    _add_file(spark, src, "b", [_record(2, 1000), _record(3, 1300)])
    run()
    assert _counts(sink) == {("07030", 1000): 3, ("07030", 1300): 1}
    _add_file(spark, src, "c", [_record(4, 1000), _record(5, 1000), _record(6, 1290)])
    run()
    assert _counts(sink) == {("07030", 1000): 3, ("07030", 1300): 1, ("07030", 1290): 1}


def test_counts_add_up_across_restarts_without_lateness(spark, tmp_dir):
    src = os.path.join(tmp_dir, "topic")
    os.makedirs(src)
    sink = live.live_view(spark, os.path.join(tmp_dir, "view"))
    ckpt = os.path.join(tmp_dir, "ckpt")
    opts = {"pathGlobFilter": "*.parquet"}
    for i, batch in enumerate([[1000, 1000], [1000, 5000], [1000]]):
        _add_file(spark, src, f"f{i}", [_record(10 * i + j, s) for j, s in enumerate(batch)])
        events = live.topic_events(topic_stream(spark, src, "parquet", opts))
        _run(live.write_live_counts(live.live_counts(events), sink, ckpt, ONCE))
    assert _counts(sink) == {("07030", 1000): 4, ("07030", 5000): 1}


def test_retained_view_drops_expired_seconds(spark, tmp_dir):
    src = os.path.join(tmp_dir, "topic")
    os.makedirs(src)
    _add_file(spark, src, "a", [_record(0, 1000), _record(1, 1100), _record(2, 1200), _record(3, 1200)])
    sink = live.RetainedLiveView(spark, os.path.join(tmp_dir, "view"), ttl_seconds=120)
    events = live.topic_events(topic_stream(spark, src, "parquet", {"pathGlobFilter": "*.parquet"}))
    _run(live.write_live_counts(live.live_counts(events, lateness_seconds=120), sink,
                                os.path.join(tmp_dir, "ckpt"), ONCE))
    got = {int((r.bucket_ts - EPOCH).total_seconds()): r.views for r in sink.read().collect()}
    assert got == {1100: 1, 1200: 2}


def test_archive_lands_each_record_once_by_event_hour(spark, tmp_dir):
    src = os.path.join(tmp_dir, "topic")
    os.makedirs(src)
    opts = {"pathGlobFilter": "*.parquet"}
    root, ckpt = os.path.join(tmp_dir, "hourly"), os.path.join(tmp_dir, "ckpt")
    bad = (9, 0, None, "{bad".encode(), "listing-views", EPOCH + dt.timedelta(seconds=7300), 0)
    _add_file(spark, src, "a", [_record(0, 100), _record(1, 3700, received_s=7300)])
    _run(stream_archive.archive_topic(topic_stream(spark, src, "parquet", opts), root, ckpt, ONCE))
    _add_file(spark, src, "b", [bad])
    _run(stream_archive.archive_topic(topic_stream(spark, src, "parquet", opts), root, ckpt, ONCE))
    got = sorted((r.dt, r.hr, r.value[:6]) for r in read_archive_text(spark, root).collect())
    assert got == [("1970-01-01", "00", '{"time'), ("1970-01-01", "01", '{"time'), ("1970-01-01", "02", "{bad")]


def test_landed_text_keeps_carriage_returns(spark, tmp_dir):
    src, root = os.path.join(tmp_dir, "topic"), os.path.join(tmp_dir, "hourly")
    os.makedirs(src)
    # Deliberately odd line ends, made up for this test.
    values = ['{"timestamp": "19700101-000000"}\r', "a\rb", " c "]
    _add_file(spark, src, "a", [(i, 0, None, v.encode(), "listing-views", EPOCH, 0) for i, v in enumerate(values)])
    _run(stream_archive.archive_topic(topic_stream(spark, src, "parquet", {"pathGlobFilter": "*.parquet"}), root,
                                      os.path.join(tmp_dir, "ckpt"), ONCE))
    assert sorted(r.value for r in read_archive_text(spark, root).collect()) == sorted(values)


def test_hours_that_got_messages_are_refreshed(spark, tmp_dir):
    """Views follow the landed hours, also when a run stops before the refresh or a batch lands again."""
    src, root = os.path.join(tmp_dir, "topic"), os.path.join(tmp_dir, "hourly")
    os.makedirs(src)
    views = ViewSet(spark, os.path.join(tmp_dir, "views"))
    views.zip_hourly.seed(spark.createDataFrame([("07030", 1970010100, 50), ("07030", 1969123123, 7)], ZIP_EXPORT))

    def land():
        _run(stream_archive.archive_topic(topic_stream(spark, src, "parquet", {"pathGlobFilter": "*.parquet"}), root,
                                          os.path.join(tmp_dir, "ckpt"), ONCE))

    def stored():
        return {(r.house_zipcode, r.date): r["count"] for r in views.zip_hourly.read().collect()}

    bad = (9, 0, None, b"{bad", "listing-views", EPOCH + dt.timedelta(seconds=20), 0)
    _add_file(spark, src, "a", [_record(0, 10), _record(1, 3700), _record(2, 3800), bad])
    land()
    assert refresh_landed_hours(root, views) == [EPOCH.replace(tzinfo=None), EPOCH.replace(tzinfo=None, hour=1)]
    assert stored() == {("07030", 1969123123): 7, ("07030", 1970010100): 1, ("07030", 1970010101): 2}
    assert [r.value for r in views.read_quarantine().collect()] == ["{bad"]
    assert refresh_landed_hours(root, views) == []
    # Two batches land before the next refresh; the second is late by hours.
    _add_file(spark, src, "b", [_record(3, 7300)])
    land()
    _add_file(spark, src, "c", [_record(4, 20, received_s=90000)])
    land()
    log = os.path.join(tmp_dir, "views", "_refreshed_batches")
    assert len(refresh_landed_hours(root, views)) == 2
    expected = {("07030", 1969123123): 7, ("07030", 1970010100): 2, ("07030", 1970010101): 2, ("07030", 1970010102): 1}
    assert stored() == expected
    # A run that stops between its writes and its note repeats the refresh.
    os.rename(os.path.join(log, "2"), os.path.join(tmp_dir, "lost note"))
    assert len(refresh_landed_hours(root, views)) == 2 and stored() == expected
    assert views.pair_hourly.read().agg({"count": "sum"}).first()[0] == 5


def test_replayed_batches_are_added_once(spark, tmp_dir):
    view = live.live_view(spark, os.path.join(tmp_dir, "view"))
    batch = spark.createDataFrame([("07030", EPOCH, 2), ("07030", EPOCH + dt.timedelta(seconds=61), 1)], live.ZIP_LIVE)
    for batch_id in (0, 0, 1, 0, 1):
        view.add(batch, "checkpoint", batch_id)
    assert _counts(view) == {("07030", 0): 4, ("07030", 61): 2}


def test_live_counts_without_lateness_keep_no_state(spark, tmp_dir):
    src = os.path.join(tmp_dir, "topic")
    os.makedirs(src)
    view = live.live_view(spark, os.path.join(tmp_dir, "view"), pair=True)
    for i, seconds in enumerate([[1000, 1000], [1000, 5000], [1000]]):
        _add_file(spark, src, f"f{i}", [_record(10 * i + j, s) for j, s in enumerate(seconds)])
        query = live.add_live_counts(live.topic_events(topic_stream(spark, src, "parquet", {"pathGlobFilter": "*.parquet"})),
                                     view, os.path.join(tmp_dir, "ckpt"), pair=True, trigger=ONCE)
        _run(query)
        assert query.lastProgress is None or not query.lastProgress["stateOperators"]
    assert _counts(view) == {("07030", 1000): 4, ("07030", 5000): 1}


def test_topic_rejects_have_reasons(spark, tmp_dir):
    recs = [(0, 0, None, b"", "listing-views", EPOCH, 0),
            (1, 0, None, b'{"timestamp": "x"}', "listing-views", EPOCH, 0),
            (2, 0, None, b'{"timestamp": "19700101-000000"}', "listing-views", EPOCH, 0)]
    df = spark.createDataFrame(recs, TOPIC_RECORD)
    got = sorted((r.offset, r.reason) for r in live.topic_rejects(df).collect())
    assert got == [(0, "bad_json"), (1, "bad_time"), (2, "no_house_zip")]


def test_topic_replayed_in_receive_order_stays_within_lateness_bounds(spark, sf_small, tmp_dir):
    """The topic copy fed in 20-minute slices of receive time, one micro-batch each."""
    from pyspark.sql import functions as F

    from zipflow.sources.topic import topic_table

    topic = topic_table(spark, os.path.join(sf_small, "view_topic.parquet"))
    slot = (F.unix_timestamp("timestamp") / 1200).cast("long")
    slices = topic.withColumn("slot", slot)
    src = os.path.join(tmp_dir, "src")
    sink = live.live_view(spark, os.path.join(tmp_dir, "view"))
    for i, s in enumerate(sorted(r[0] for r in slices.select("slot").distinct().collect())):
        slices.where(F.col("slot") == s).drop("slot").coalesce(1).write.parquet(f"{src}/b{i:03d}")
        events = live.topic_events(topic_stream(spark, src, "parquet", {"recursiveFileLookup": "true"}))
        _run(live.write_live_counts(live.live_counts(events, lateness_seconds=120), sink,
                                    os.path.join(tmp_dir, "ckpt"), ONCE))
    got = {(r.house_zipcode, r.bucket_ts): r.views for r in sink.read().collect()}
    ev = live.topic_events(topic).withColumn("bucket_ts", F.date_trunc("second", "event_ts"))
    in_time = F.col("received") <= F.col("event_ts") + F.expr("INTERVAL 118 SECONDS")
    bounds = {(r.house_zipcode, r.bucket_ts): (r.lo, r.hi) for r in ev.groupBy("house_zipcode", "bucket_ts")
              .agg(F.count(F.when(in_time, 1)).alias("lo"), F.count(F.lit(1)).alias("hi")).collect()}
    assert set(got) <= set(bounds)
    for key, (lo, hi) in bounds.items():
        if lo > 0:
            assert lo <= got[key] <= hi


def test_live_feed_polling_serves_feeds_while_streaming(spark, sf_small):
    from zipflow import jobs

    out = jobs.live_feed_polling(spark, sf_small, polls=2, interval_seconds=1.0, n=5).collect()
    assert out, "the feed had rows while the stream ran"
    per_poll = {}
    for r in out:
        per_poll.setdefault(r.poll, []).append((r.bucket_ts, r.house_zipcode))
    for rows in per_poll.values():
        assert len(rows) <= 5
        assert rows == sorted(rows, key=lambda x: (-x[0].timestamp(), x[1]))
