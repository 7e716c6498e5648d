"""The archive layouts give the same lines, and hour scans prune folders."""

from __future__ import annotations

import os
import re

from tests.conftest import rows_of
from zipflow.sources.archive import (read_archive_partitioned, read_archive_table,
                                     scan_previous_day, scan_previous_hour,
                                     write_archive_partitioned)

COLS = ("msg_offset", "topic_partition", "archive_hour", "value")


def test_partitioned_archive_scans_match_and_prune(spark, sf_small, tmp_dir):
    table = read_archive_table(spark, os.path.join(sf_small, "view_archive.parquet"))
    root = os.path.join(tmp_dir, "archive")
    write_archive_partitioned(table, root)
    parted = read_archive_partitioned(spark, root)
    assert rows_of(parted.select(*COLS)) == rows_of(table.select(*COLS))
    for scan in (scan_previous_hour, scan_previous_day):
        a = scan(parted, "2025-03-10 14:20:00").select(*COLS)
        b = scan(table, "2025-03-10 14:20:00").select(*COLS)
        assert rows_of(a) == rows_of(b)
        plan = a._jdf.queryExecution().executedPlan().toString()
        filters = re.findall(r"PartitionFilters: \[[^\]]*\]", plan)
        assert filters and re.search(r"dt#\d+ = 2025-03-(09|10)", filters[0]) and "hr#" in filters[0]


def test_gzip_text_archive_scans_match(spark, sf_small, tmp_dir):
    from pyspark.sql import functions as F

    from zipflow.sources.archive import read_archive_text

    table = read_archive_table(spark, os.path.join(sf_small, "view_archive.parquet"))
    root = os.path.join(tmp_dir, "text")
    (table.where(F.col("value") != "")
     .withColumn("dt", F.regexp_replace(F.substring("archive_hour", 1, 10), "/", "-"))
     .withColumn("hr", F.substring("archive_hour", 12, 2))
     .select("value", "dt", "hr").write.option("compression", "gzip").partitionBy("dt", "hr").text(root))
    text = read_archive_text(spark, root)
    a = scan_previous_hour(text, "2025-03-10 14:20:00").select("archive_hour", "value")
    b = scan_previous_hour(table, "2025-03-10 14:20:00").where(F.col("value") != "").select("archive_hour", "value")
    assert rows_of(a) == rows_of(b)
    plan = a._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*2025-03-10", plan)
