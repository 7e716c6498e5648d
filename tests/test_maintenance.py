"""Keyed writes, refreshes and rebuilds: replace by key, safe to rerun, sums agree."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import rows_of
from zipflow import jobs
from zipflow.operators import views
from zipflow.operators.parse import parse_events
from zipflow.plans.maintenance import ViewSet, backfill_hourly, correct_late_hours, rebuild, refresh_hourly
from zipflow.schemas import ARCHIVE_LINE
from zipflow.sources.archive import read_archive_partitioned, write_archive_partitioned
from zipflow.sources.files import read_table


def test_upsert_replaces_and_keeps(spark, tmp_dir):
    vs = ViewSet(spark, tmp_dir)
    base = spark.createDataFrame([("07030", 20160105, 4), ("06001", 20160131, 1), ("10003", 20160105, 1)],
                                 "house_zipcode string, date int, count bigint")
    vs.zip_daily.upsert(base)
    vs.zip_daily.upsert(spark.createDataFrame([("07030", 20160105, 9)], "house_zipcode string, date int, count bigint"))
    got = sorted(tuple(r) for r in vs.zip_daily.read().collect())
    assert got == [("06001", 20160131, 1), ("07030", 20160105, 9), ("10003", 20160105, 1)]


def test_null_viewer_zip_is_a_key(spark, tmp_dir):
    vs = ViewSet(spark, tmp_dir)
    schema = "user_zipcode string, date int, house_zipcode string, count bigint"
    vs.pair_daily.upsert(spark.createDataFrame([(None, 20160105, "07030", 2)], schema))
    vs.pair_daily.upsert(spark.createDataFrame([(None, 20160105, "07030", 5)], schema))
    assert [tuple(r) for r in vs.pair_daily.read().collect()] == [(None, 20160105, "07030", 5)]


def test_hourly_refresh_is_idempotent(spark, sf_small, tmp_dir):
    archive = read_table(spark, sf_small, "view_archive")
    vs = ViewSet(spark, tmp_dir)
    vs.zip_hourly.seed(read_table(spark, sf_small, "zip_hour_views"))
    refresh_hourly(archive, vs, "2025-03-10 14:20:00")
    first = (rows_of(vs.zip_hourly.read()), rows_of(vs.pair_hourly.read()))
    refresh_hourly(archive, vs, "2025-03-10 14:20:00")
    assert (rows_of(vs.zip_hourly.read()), rows_of(vs.pair_hourly.read())) == first


def test_rebuild_views_agree(spark, sf_small, tmp_dir):
    archive = read_table(spark, sf_small, "view_archive")
    vs = ViewSet(spark, tmp_dir)
    rebuild(archive, vs)
    total = parse_events(archive).count()
    for name in ("zip_hour", "zip_day", "pair_hour", "pair_day"):
        assert vs.view(name).read().agg(F.sum("count")).first()[0] == total
    day_from_hours = (vs.zip_hourly.read().groupBy("house_zipcode", F.floor(F.col("date") / 100).alias("d"))
                      .agg(F.sum("count").alias("c")))
    days = vs.zip_daily.read().select("house_zipcode", F.col("date").cast("bigint").alias("d"), F.col("count").alias("c"))
    assert rows_of(day_from_hours) == rows_of(days)
    assert len(vs.read_quarantine().collect()) == archive.count() - total
    rebuild(archive, vs)
    assert vs.zip_hourly.read().agg(F.sum("count")).first()[0] == total


def test_rebuild_replaces_stored_keys_and_keeps_others(spark, tmp_dir):
    def line(time, viewer, house):
        user = '{"id": "1", "zipcode": "%s"}' % viewer if viewer else "null"
        return (1, 0, None, "2025/03/01/10", '{"timestamp": "%s", "user": %s, "house": {"zipcode": "%s"}}' % (time, user, house))

    # Made up for this test: a repeated line, viewers without a ZIP, and two lines that can't be counted.
    lines = [line("20250301-100000", "6001", "7030")] * 2 + [
        line("20250301-110000", "6001", "7030"), line("20250301-110000", None, "7030"), line("20250302-000000", None, "7031"),
        line("no time", "6001", "7030"), (2, 0, None, "2025/03/01/11", "")]
    archive = spark.createDataFrame(lines, ARCHIVE_LINE)
    expected = {
        "zip_hour": {("07030", 2025030110, 2), ("07030", 2025030111, 2), ("07031", 2025030200, 1)},
        "zip_day": {("07030", 20250301, 4), ("07031", 20250302, 1)},
        "pair_hour": {("06001", 2025030110, "07030", 2), ("06001", 2025030111, "07030", 1), (None, 2025030111, "07030", 1),
                      (None, 2025030200, "07031", 1)},
        "pair_day": {("06001", 20250301, "07030", 3), (None, 20250301, "07030", 1), (None, 20250302, "07031", 1)}}
    kept = {"zip_hour": ("07030", 2025030112, 9), "zip_day": ("99999", 20250301, 9),
            "pair_hour": (None, 2025030110, "07030", 9), "pair_day": (None, 20250301, "07031", 9)}
    for targets in (tuple(expected), ("zip_day",), ("pair_day", "zip_day"), ("zip_hour", "zip_day")):
        vs = ViewSet(spark, os.path.join(tmp_dir, "-".join(targets)))
        for name in targets:
            replaced = (*min(expected[name], key=str)[:-1], 100)
            vs.view(name).upsert(spark.createDataFrame([kept[name], replaced], vs.view(name).schema))
        for _ in range(2):
            rebuild(archive, vs, targets)
            for name in targets:
                assert sorted(map(tuple, vs.view(name).read().collect()), key=str) == sorted({*expected[name], kept[name]}, key=str)
        assert vs.read_quarantine().count() == 2


def test_backfill_resumes_and_matches_single_hours(spark, sf_small, tmp_dir):
    archive = read_table(spark, sf_small, "view_archive")
    a = ViewSet(spark, os.path.join(tmp_dir, "a"))
    done = backfill_hourly(archive, a, "2025-03-02 00:00:00", "2025-03-02 05:00:00", hours_per_batch=4)
    assert len(done) == 6
    assert backfill_hourly(archive, a, "2025-03-02 00:00:00", "2025-03-02 05:00:00") == []
    b = ViewSet(spark, os.path.join(tmp_dir, "b"))
    for h in range(6):
        refresh_hourly(archive, b, f"2025-03-02 {h + 1:02d}:10:00", targets=("zip_hour",))
    assert rows_of(a.zip_hourly.read()) == rows_of(b.zip_hourly.read())


def test_pairs_sum_to_zip_counts(spark, sf_small):
    ev = parse_events(read_table(spark, sf_small, "view_archive"))
    assert rows_of(views.drop_user(views.count_pair_views(ev, "hour"))) == rows_of(views.count_zip_views(ev, "hour"))


def test_strict_quarantine_fails(spark, sf_small):
    import pytest
    with pytest.raises(Exception):
        jobs.quarantine_view_events(spark, sf_small, strict=True)


def test_published_messages_parse_back(spark, sf_small):
    msgs = jobs.publish_events_to_topic(spark, sf_small)
    again = parse_events(msgs)
    original = parse_events(read_table(spark, sf_small, "view_archive"))
    cols = ["event_ts", "user_id", "user_zipcode", "house_zipcode", "price"]
    assert rows_of(again.select(*cols)) == rows_of(original.select(*cols))
    assert msgs.where(F.col("value").rlike(r'"\{[0-9]|[0-9]\}"') | F.col("value").contains(": ")).count() == 0


def test_lookups_on_stored_views_read_one_partition(spark, sf_small, tmp_dir):
    import re

    from zipflow.operators import lookups

    archive = read_table(spark, sf_small, "view_archive")
    vs = ViewSet(spark, tmp_dir)
    rebuild(archive, vs)
    hour = vs.period_views("zip_hour", "2025-03-10 13:00:00", "hour")
    assert {re.search(r"/day=(\d+)/", f)[1] for f in hour.inputFiles()} == {"20250310"}
    from_store = lookups.popular_zips(hour, "2025-03-10 13:00:00", "hour")
    assert rows_of(from_store) == rows_of(jobs.popular_zips_hourly(spark, sf_small))
    pairs = vs.period_views("pair_day", "2025-03-10", "day")
    origins = lookups.viewer_origins(pairs, "14509", "2025-03-10", "day")
    assert rows_of(origins) == rows_of(jobs.viewer_origins_daily(spark, sf_small))


def test_late_lines_are_recounted_from_their_own_folders(spark, tmp_dir):
    """Lines of 3 March 05:00 lie in three folders; only these are read for its new count."""
    def line(time, folder):
        value = '{"timestamp": "%s", "user": {"id": "1"}, "house": {"zipcode": "7030"}}' % time
        return (1, 0, None, folder, value)

    before = [line("20250301-100000", "2025/03/01/10"), line("20250303-050000", "2025/03/03/05"),
              line("20250303-050100", "2025/03/03/09"), line("20250303-070000", "2025/03/03/07")]
    vs = ViewSet(spark, os.path.join(tmp_dir, "views"))
    write_archive_partitioned(spark.createDataFrame(before, ARCHIVE_LINE), f"{tmp_dir}/first")
    correct_late_hours(read_archive_partitioned(spark, f"{tmp_dir}/first"), vs, "2025-03-04 00:10:00")
    assert [tuple(r) for r in vs.zip_hourly.read().collect()] == [("07030", 2025030305, 2)]

    after = [*before, line("20250303-050200", "2025/03/04/01"), line("20250304-020000", "2025/03/04/02"),
             line("20250303-050300", "2025/03/05/00")]
    write_archive_partitioned(spark.createDataFrame(after, ARCHIVE_LINE), f"{tmp_dir}/second")
    archive = read_archive_partitioned(spark, f"{tmp_dir}/second")
    assert vs.index_folders(archive, "2025-03-05 00:00:00") == 2
    folders = vs.folders_of_late_hours("2025-03-05 00:00:00")
    assert sorted(f.strftime("%d/%H") for f in folders) == ["03/05", "03/09", "04/01"]
    correct_late_hours(archive, vs, "2025-03-05 00:10:00")
    assert [tuple(r) for r in vs.zip_hourly.read().collect()] == [("07030", 2025030305, 3)]
