"""Expected rows worked out by hand from the rules that each result follows.

All views, ZIPs and prices here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zipflow.operators import audience, geo, lateness, lookups, market, views
from zipflow.sources import archive as archives
from zipflow.sources.archive import compacted
from zipflow.streaming import live

ZIP_VIEW = "house_zipcode string, bucket_ts timestamp, views long"
PAIR_VIEW = f"user_zipcode string, {ZIP_VIEW}"
STATES = "zipcode string, state string, county string"


def at(day, hour=0, minute=0, second=0):
    return dt.datetime(2025, 3, day, hour, minute, second)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def states(spark):
    return spark.createDataFrame([("07030", "NJ", "A"), ("07031", "NJ", "A"), ("10001", "NY", "B")], STATES)


def test_exported_views(spark):
    zips = spark.createDataFrame([("07030", at(1, 9), 3)], ZIP_VIEW)
    assert [r.asDict() for r in views.export_zip_view(zips, "hour").collect()] == [
        {"house_zipcode": "07030", "date": 2025030109, "count": 3}]
    pairs = spark.createDataFrame([(None, "07030", at(31), 2), ("10001", "07030", at(31), 1)], PAIR_VIEW)
    exported = views.export_pair_view(pairs, "day")
    assert exported.columns == ["user_zipcode", "date", "house_zipcode", "count"]
    assert rows(exported) == [("10001", 20250331, "07030", 1), (None, 20250331, "07030", 2)]


def test_views_of_one_state(spark):
    counts = spark.createDataFrame([("07030", at(1), 5), ("10001", at(1), 7), ("99999", at(1), 9)], ZIP_VIEW)
    assert rows(geo.filter_by_state(counts, "house_zipcode", states(spark), "NJ")) == [("07030", at(1), 5)]
    assert rows(geo.filter_by_state(counts, "house_zipcode", states(spark), "nj")) == []
    assert rows(geo.state_map_values(counts, states(spark), "NJ")) == [("07030", 5), ("07031", None)]


def test_history_documents(spark):
    daily = spark.createDataFrame([("07030", at(2), 4), ("07030", at(1), 10), ("10001", at(1), 1)], ZIP_VIEW)
    assert rows(lookups.history_documents(daily, "7030")) == [(
        "07030", '{"jsonresponse":[{"zipcode":"07030","date":"20250301","count":"10"},'
                 '{"zipcode":"07030","date":"20250302","count":"4"}]}')]
    assert lookups.history_documents(daily, "6001").isEmpty()


def test_history_range_includes_both_ends(spark):
    hourly = spark.createDataFrame([("07030", at(1, 9), 1), ("07030", at(1, 10), 2), ("07030", at(2, 9), 3), ("07030", at(2, 10), 4),
                                    ("10001", at(9), 5)], ZIP_VIEW)
    hours = {at(1, 9): 1740819600000, at(1, 10): 1740823200000, at(2, 9): 1740906000000, at(2, 10): 1740909600000}
    day = [tuple(r) for r in lookups.history_range(hourly, "07030", "day").collect()]
    assert day == [(hours[at(1, 10)], 2), (hours[at(2, 9)], 3), (hours[at(2, 10)], 4)]
    assert [r["views"] for r in lookups.history_range(hourly, "07030", "all").collect()] == [1, 2, 3, 4]
    with pytest.raises(ValueError):
        lookups.history_range(hourly, "07030", "month")


def test_late_and_early_lines(spark):
    lines = spark.createDataFrame([(at(1, 9, 59), "2025/03/01/09"), (at(1, 9, 59), "2025/03/01/10"), (at(1, 9), "2025/03/04/00"),
                                   (at(1, 10), "2025/03/01/09")], "event_ts timestamp, archive_hour string")
    assert rows(lateness.late_line_counts(lines)) == sorted([(at(1, 9), 3, 2, 0), (at(1, 10), 1, 0, 1)], key=str)


def test_top_origin(spark):
    pairs = spark.createDataFrame([("10001", "07030", at(1), 2), ("06001", "07030", at(1), 2), (None, "07030", at(1), 9),
                                   ("10001", "07030", at(2), 1), (None, "07031", at(1), 1)], PAIR_VIEW)
    assert rows(audience.top_origin(pairs)) == [("07030", at(1), "06001", 2), ("07030", at(2), "10001", 1)]


def test_trending_counts_the_minutes_before_each_full_minute(spark):
    minutes = spark.createDataFrame([("a", at(1, 0, 0), 3), ("b", at(1, 0, 0), 1), ("b", at(1, 0, 1), 2)], ZIP_VIEW)
    assert rows(live.trending(minutes, minutes=2, n=1)) == [
        (at(1, 0, 1), 1, "a", 3), (at(1, 0, 2), 1, "a", 3), (at(1, 0, 3), 1, "b", 2)]


def test_price_bands(spark):
    events = spark.createDataFrame([("a", at(1, 5), 99_999), ("a", at(1, 6), 0), ("a", at(1), 100_000), ("a", at(1), None)],
                                   "house_zipcode string, event_ts timestamp, price long")
    day = dt.date(2025, 3, 1)
    assert rows(views.count_price_bands(events)) == [("a", day, 0, 2), ("a", day, 100_000, 1), ("a", day, None, 1)]


def test_weekly_growth(spark):
    # 1, 8 and 22 March 2025 are Saturdays; nobody views anything in the week of the 15th.
    daily = spark.createDataFrame([("a", at(1), 2), ("a", at(7), 2), ("b", at(3), 1), ("a", at(8), 6), ("c", at(9), 1), ("a", at(22), 5)],
                                  ZIP_VIEW)
    first, second, last = (dt.date(2025, 3, d) for d in (1, 8, 22))
    assert rows(views.weekly_growth(daily)) == sorted([
        ("a", first, 4, None, None, None), ("a", second, 6, 4, 2, 0.5), ("a", last, 5, None, None, None),
        ("b", first, 1, None, None, None), ("b", second, 0, 1, -1, -1.0), ("c", second, 1, 0, 1, None)], key=str)


def test_monthly_views_with_market(spark):
    sales = spark.createDataFrame([("7030", "x", "4", ""), ("10001", "x", "0", "2")],
                                  "zipcode string, region_name string, m2025_02 string, m2025_03 string")
    prices = spark.createDataFrame([("7030", "c", "m", "n", "5.5", "1000.4")],
                                   "zipcode string, city string, metro string, county_name string, m2025_02 string, m2025_03 string")
    monthly = spark.createDataFrame([("07030", at(1), 5), ("10001", at(1), 6), ("06001", at(1), 7),
                                     ("07030", dt.datetime(2025, 4, 1), 8)], ZIP_VIEW)
    found = {r[:4]: r[4] for r in rows(market.monthly_views_with_market(monthly, sales, prices))}
    month = dt.date(2025, 3, 1)
    assert set(found) == {("07030", month, 5, 0), ("10001", month, 6, 2), ("06001", month, 7, None),
                          ("07030", dt.date(2025, 4, 1), 8, None)}
    assert float(found["07030", month, 5, 0]) == pytest.approx(1000.4, abs=.5)
    assert [v for k, v in found.items() if k[2] != 5] == [None] * 3


def test_home_values_join_alike_by_shuffle_and_broadcast(spark):
    prices = spark.createDataFrame([("7030", "c", "m", "n", "100.0", "200.0"), ("10001", "c", "m", "n", "", "300.0")],
                                   "zipcode string, city string, metro string, county_name string, m2025_02 string, m2025_03 string")
    events = spark.createDataFrame([(at(d), str(u), "10001", z) for d in (1, 2) for u in range(50) for z in ("07030", "10001", "06001")] * 2,
                                   "event_ts timestamp, user_id string, user_zipcode string, house_zipcode string")
    broadcast = market.attach_home_value(events, prices)
    shuffled = market.attach_home_value(events, prices, most_broadcast=0, salts=7)
    assert "SortMergeJoin" in shuffled._jdf.queryExecution().executedPlan().toString()
    assert rows(broadcast) == rows(shuffled)
    values = {(r["house_zipcode"], r["home_value"] is None) for r in shuffled.collect()}
    assert shuffled.count() == 600 and values == {("07030", False), ("10001", False), ("06001", True)}


def test_compacted_archive(spark):
    def value(time):
        return '{"timestamp": "%s", "house": {"zipcode": "7030"}}' % time

    lines = [(1, 0, "p", "2025/03/02/00", value("20250301-090000")), (1, 0, "p", "2025/03/01/09", value("20250301-090000")),
             (2, 0, "p", "2025/03/01/09", "{bad"), (None, 0, None, "2025/03/01/09", value("20250301-080000")),
             (None, 0, None, "2025/03/01/09", value("20250301-080000"))]
    archive = spark.createDataFrame(lines, "msg_offset long, topic_partition int, producer_key string, archive_hour string, value string")
    found = rows(compacted(archive).select("msg_offset", "archive_hour", "value"))
    assert found == [(1, "2025/03/01/09", value("20250301-090000")), (2, "2025/03/01/09", "{bad"),
                     (None, "2025/03/01/08", value("20250301-080000")), (None, "2025/03/01/08", value("20250301-080000"))]


def test_compaction_spreads_a_growing_archive(spark, monkeypatch):
    monkeypatch.setattr(archives, "TASK_BYTES", 1000)
    for lines in (100, 1000):
        archive = spark.range(lines).selectExpr("id AS msg_offset", "0 AS topic_partition", "'p' AS producer_key",
                                                "'2025/03/01/09' AS archive_hour", "repeat('x', 100) AS value")
        once = compacted(archive.union(archive))
        sizes = once.groupBy(F.spark_partition_id()).count().collect()
        assert once.count() == lines and max(r["count"] for r in sizes) < 40
