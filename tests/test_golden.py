"""Hand-checkable cases for parsing, normalization, counting and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from zipflow.functions import normalize_zip, pad_zip, parse_event_time, unbrace
from zipflow.operators import lookups, views
from zipflow.operators.parse import parse_events, quarantine_events

# Made-up view lines for the test, one per case.
GOLDEN = [
    ("20160105-030001", "10001", "7030"),
    ("20160105-030001", "10001", "{07030}"),
    ("20160105-035959", "6001", "7030"),
    ("20160105-130000", "10001", "7030"),
    ("20160105-235959", "6001", "10003"),
    ("20160106-000000", "6001", "{10003}"),
    ("20160131-235959", "7030", "6001"),
    ("20160201-000000", "7030", "6001"),
    ("20160230-120000", "7030", "6001"),
]


def _line(ts, user_zip, house_zip):
    return ('{"timestamp":"%s","user":{"id":"0","zipcode":"%s"},'
            '"house":{"zipcode":"%s","price":"{450000}"}}' % (ts, user_zip, house_zip))


def golden_lines(spark):
    values = [_line(*g) for g in GOLDEN]
    values.append('{"timestamp":"20160105-030001","user":{"id":"0","zipcode":"7030"}}')
    values.append("{bad")
    rows = [(i, 0, "2016/01/05/03", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_offset bigint, topic_partition int, archive_hour string, value string")


def test_valid_and_rejected_lines(spark):
    lines = golden_lines(spark)
    assert parse_events(lines).count() == 8
    reasons = sorted(r.reason for r in quarantine_events(lines).collect())
    assert reasons == ["bad_json", "bad_time", "no_house_zip"]


def test_braced_price_and_zip_are_unbraced(spark):
    ev = parse_events(golden_lines(spark)).where(F.col("house_zipcode") == "07030").collect()
    assert {r.price for r in ev} == {450000}
    assert len(ev) == 4


def test_hourly_and_daily_zip_counts(spark):
    ev = parse_events(golden_lines(spark))
    hourly = {(r.house_zipcode, r.bucket_ts.strftime("%Y%m%d%H")): r.views
              for r in views.count_zip_views(ev, "hour").collect()}
    assert hourly == {
        ("06001", "2016013123"): 1, ("06001", "2016020100"): 1,
        ("07030", "2016010503"): 3, ("07030", "2016010513"): 1,
        ("10003", "2016010523"): 1, ("10003", "2016010600"): 1,
    }
    daily = {(r.house_zipcode, r.bucket_ts.strftime("%Y%m%d")): r.views
             for r in views.count_zip_views(ev, "day").collect()}
    assert daily == {("06001", "20160131"): 1, ("06001", "20160201"): 1,
                     ("07030", "20160105"): 4, ("10003", "20160105"): 1, ("10003", "20160106"): 1}


def test_history_keeps_hours_apart_and_in_order(spark):
    ev = parse_events(golden_lines(spark))
    rows = [tuple(r) for r in lookups.zip_history(views.count_zip_views(ev, "hour"), "7030").collect()]
    assert rows == [(1451962800000, 3), (1451998800000, 1)]


def test_origins_are_not_destinations(spark):
    ev = parse_events(golden_lines(spark))
    pairs = views.count_pair_views(ev, "day")
    origins = {r.user_zipcode: r.views for r in lookups.viewer_origins(pairs, "7030", "2016-01-05", "day").collect()}
    assert origins == {"10001": 3, "06001": 1}
    assert lookups.viewer_destinations(pairs, "7030", "2016-01-05", "day").count() == 0


def test_live_feed_orders_newest_first(spark):
    ev = parse_events(golden_lines(spark))
    live = views.count_zip_views(ev, "second")
    rows = [(r.house_zipcode, r.clock, r.views)
            for r in lookups.live_feed(live, "2016-02-01 00:00:02").collect()]
    assert rows == [("06001", "00:00:00", 1), ("06001", "23:59:59", 1)]


def test_latest_rows_break_ties_by_zip(spark):
    df = spark.createDataFrame(
        [("07030", dt.datetime(2020, 1, 1, 0, 0, 1), 1), ("06001", dt.datetime(2020, 1, 1, 0, 0, 1), 2),
         ("10001", dt.datetime(2020, 1, 1, 0, 0, 0), 5)],
        "house_zipcode string, bucket_ts timestamp, views bigint")
    assert [r.house_zipcode for r in lookups.latest_rows(df, 2).collect()] == ["06001", "07030"]


def test_column_functions(spark):
    df = spark.createDataFrame(
        [("{07304}",), ("x{12}y{3}",), ("7304",), ("{}",), ("{a1}",), ("",), (None,), ("123456",)], "z string")
    got = [tuple(r) for r in df.select("z", unbrace("z"), pad_zip("z"), normalize_zip("z")).collect()]
    assert got == [
        ("{07304}", "07304", "{07304}", "07304"),
        ("x{12}y{3}", "12", "x{12}y{3}", "00012"),
        ("7304", "7304", "07304", "07304"),
        ("{}", "{}", "000{}", "000{}"),
        ("{a1}", "{a1}", "0{a1}", "0{a1}"),
        ("", "", "00000", "00000"),
        (None, None, None, None),
        ("123456", "123456", "123456", "123456"),
    ]


def test_event_time_parsing(spark):
    df = spark.createDataFrame(
        [("20160105-134501Z",), ("20161305-000000",), ("20160230-120000",), ("20160105-240000",),
         ("",), ("2016-01-05 13:45:01",), ("x20160105-134501.250",)], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got == [dt.datetime(2016, 1, 5, 13, 45, 1), None, None, None, None, None,
                   dt.datetime(2016, 1, 5, 13, 45, 1)]


def test_zip_arguments_are_normalized_before_the_text_prefilter(spark, sf_small):
    from tests.conftest import rows_of
    from zipflow import jobs

    assert jobs.zip_needle("x{12}y{3}") == "12"
    assert jobs.zip_needle("{07030}") == "7030"
    assert jobs.zip_needle("123456") == "123456"
    assert jobs.zip_needle("0") == ""  # normalizes to 00000: no text test is possible
    assert jobs.zip_needle("{0070}") == "70"
    want = rows_of(jobs.viewer_origins_daily(spark, sf_small, zipcode="14509"))
    assert want
    assert rows_of(jobs.viewer_origins_daily(spark, sf_small, zipcode="{14509}")) == want
    hist = rows_of(jobs.zip_history_daily(spark, sf_small, zipcode="8674"))
    assert hist and hist == rows_of(jobs.zip_history_daily(spark, sf_small, zipcode="x{08674}"))
