"""Which lines count as valid, one example for each rule."""

import shutil

import pytest

from zipflow import jobs
from zipflow.operators.parse import classify

GOOD = '{"timestamp": "20250310-101500", "user": {"id": "1", "zipcode": "07030"}, "house": {"zipcode": "7030", "price": "1"}}'


@pytest.mark.parametrize("line, reason, viewer", [
    (GOOD, None, "07030"),
    (GOOD.replace('{"id": "1", "zipcode": "07030"}', '"x"'), None, None),
    (GOOD + " tail", "bad_json", None),
    (GOOD + "," + GOOD, "bad_json", None),
    (GOOD.replace('"', "'"), "bad_json", None),
    (GOOD.replace('{"zipcode": "7030", "price": "1"}', '"x"'), "no_house_zip", "07030"),
    (GOOD.replace('"7030"', '{"a": 1}'), "no_house_zip", "07030"),
    (GOOD.replace('"7030"', '"{7030}"'), None, "07030"),
    (GOOD + "]", "bad_json", None),
    (GOOD + "] junk", "bad_json", None),
    (GOOD + ',{"length": 3}', "bad_json", None),
    ("[" + GOOD + "]", "bad_json", None),
    (GOOD.replace('{"zipcode": "7030", "price": "1"}', '"{\\"zipcode\\": \\"7030\\"}"'), "no_house_zip", "07030"),
    (GOOD.replace('"price"', '"near": {"zipcode": {"a": 1}}, "price"'), None, "07030"),
    (GOOD.replace('"7030"', "true"), "no_house_zip", "07030"),
    (GOOD.replace('"7030"', "7030"), "no_house_zip", "07030"),
    (GOOD.replace('"7030"', "null"), "no_house_zip", "07030"),
    (GOOD.replace('"7030"', '""'), "no_house_zip", "07030"),
    (GOOD.replace('"07030"', '{"a": 1}'), None, None),
    (GOOD.replace('"20250310-101500"', '{"a": "20250310-101500"}'), "bad_time", "07030"),
    (GOOD.replace('"id"', '"id": "2", "id"'), None, "07030"),
    (GOOD.replace('"timestamp"', '"length": 1, "timestamp"'), None, "07030"),
    (" \t" + GOOD + "\r\n", None, "07030"),
    ("{}", "bad_time", None),
    ("null", "bad_json", None),
    ("", "bad_json", None),
    ("{bad", "bad_json", None),
    ("[1]", "bad_json", None),
    (None, "bad_json", None),
])
def test_line(spark, line, reason, viewer):
    row = classify(spark.createDataFrame([(line,)], "value string")).first()
    assert row["reason"] == reason
    if reason != "bad_json":
        assert row["user_zipcode"] == viewer


def test_topic_in_several_files_is_read_whole(spark, sf_small, tmp_dir):
    shutil.copy(f"{sf_small}/view_topic.parquet", f"{tmp_dir}/view_topic.parquet")
    spark.read.parquet(f"{sf_small}/view_topic.parquet").repartition(4).write.parquet(f"{tmp_dir}/parts/view_topic.parquet")
    one = jobs.read_topic_events(spark, tmp_dir)
    many = jobs.read_topic_events(spark, f"{tmp_dir}/parts")
    assert one.count() == many.count() > 0
    assert one.exceptAll(many).isEmpty()
