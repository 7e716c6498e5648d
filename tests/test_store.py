"""Keyed views: whole writes for readers, and batches that are added once."""

import threading

import pytest
from pyspark.sql import functions as F

from zipflow.schemas import ZIP_EXPORT
from zipflow.sinks.store import KeyedView


def view_at(spark, path, **options):
    return KeyedView(spark, path, ZIP_EXPORT, ["house_zipcode", "date"], ("day", F.floor(F.col("date") / 100)), **options)


def rows(spark, *found):
    return spark.createDataFrame(list(found), "house_zipcode string, date int, count long")


def stored(view):
    return sorted(map(tuple, view.read().collect()), key=str)


def test_rows_replace_and_add(spark, tmp_dir):
    view = view_at(spark, f"{tmp_dir}/view")
    assert stored(view) == [] and not view.exists()
    view.upsert(rows(spark, ("07030", 2025030101, 1), ("07030", 2025030201, 2), (None, 2025030101, 3)))
    view.upsert(rows(spark, (None, 2025030101, 5), ("07031", 2025030102, 6)))
    assert stored(view) == sorted([
        ("07030", 2025030101, 1), (None, 2025030101, 5), ("07031", 2025030102, 6), ("07030", 2025030201, 2)], key=str)
    assert view.values() == [20250301, 20250302]
    assert view.read_partitions([20250302, 20240101]).count() == view.read_range(20250302, 20250401).count() == 1
    for _ in range(2):
        view.add(rows(spark, ("07030", 2025030201, 10), ("06001", 2025030201, 1)), "topic", 0)
    view.add(rows(spark, ("07030", 2025030201, 100)), "topic", 1)
    assert sorted(map(tuple, view_at(spark, view.path).read_partitions([20250302]).collect())) == [
        ("06001", 2025030201, 1), ("07030", 2025030201, 112)]
    view.upsert(rows(spark))
    assert view.manifest().number == 4


def test_only_stored_partitions_are_compared(spark, tmp_dir):
    view, plans = view_at(spark, f"{tmp_dir}/view"), []
    write = view._write

    def noted(last, new, *batch):
        plans.append(new._jdf.queryExecution().optimizedPlan().toString())
        write(last, new, *batch)

    view._write = noted
    view.upsert(rows(spark, ("07030", 2025030101, 1), ("07030", 2025030101, 1), ("07031", None, 2), (None, None, 3)))
    view.upsert(rows(spark, ("07030", 2025030201, 4), ("07030", 2025030201, 4)))
    assert not any("Join" in p for p in plans)
    view.upsert(rows(spark, ("07030", 2025030301, 5), ("07031", None, 6), ("07030", 2025030201, 7)))
    assert "Join LeftAnti" in plans[2]
    assert stored(view) == sorted([("07030", 2025030101, 1), ("07030", 2025030101, 1), ("07031", None, 6), (None, None, 3),
                                   ("07030", 2025030201, 7), ("07030", 2025030301, 5)], key=str)


def test_readers_see_whole_writes(spark, tmp_dir):
    """Every write sets all rows of two days to the same number; a reader must never see two numbers."""
    view, reader = view_at(spark, f"{tmp_dir}/view"), view_at(spark, f"{tmp_dir}/view")
    keys = [(f"{z:05d}", day * 100) for z in range(50) for day in (20250301, 20250302)]
    view.upsert(rows(spark, *[(*k, 0) for k in keys]))
    early, failures = reader.read(), []

    def write():
        try:
            for n in range(1, 8):
                view.upsert(rows(spark, *[(*k, n) for k in keys]))
        except Exception as e:
            failures.append(e)

    writer, seen = threading.Thread(target=write), []
    writer.start()
    while writer.is_alive():
        found = reader.read().groupBy("count").agg(F.count("*")).collect()
        assert len(found) == 1 and found[0][1] == len(keys)
        seen.append(found[0][0])
    writer.join()
    assert not failures and seen == sorted(seen)
    assert early.agg(F.max("count")).first()[0] == 0


def test_stopped_and_competing_writes(spark, tmp_dir):
    view = view_at(spark, f"{tmp_dir}/view", keep_seconds=0)
    view.upsert(rows(spark, ("07030", 2025030101, 1)))
    publish, before = view._publish, view.manifest()
    view._publish = lambda new: (_ for _ in ()).throw(OSError("stopped"))
    with pytest.raises(OSError):
        view.upsert(rows(spark, ("07030", 2025030101, 2)))
    view._publish = publish
    assert stored(view) == [("07030", 2025030101, 1)]
    view.upsert(rows(spark, ("07030", 2025030101, 3)))
    with pytest.raises(RuntimeError, match="another writer"):
        view._write(before, rows(spark, ("07030", 2025030101, 4)))
    assert stored(view) == [("07030", 2025030101, 3)]
