"""Market tables: unpivot, rejects, distribution ranges and weighted sampling."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from zipflow.operators import market


def _wide(spark):
    # Made-up wide sales rows: two months, one ZIP listed twice after padding.
    rows = [("6001", "A", "0", ""), ("07030", "B", "2", "1"), ("10003", "C", "5", None),
            ("7777", "D", "1", "1"), ("07777", "E", "3", "3")]
    return spark.createDataFrame(rows, "zipcode string, region_name string, m2018_03 string, m2018_04 string")


def test_unpivot_adds_one_and_rejects_repeats(spark):
    got = {(r.zipcode, r.period): r.value for r in market.unpivot_sales(_wide(spark)).collect()}
    assert got == {("06001", 0): 1, ("06001", 1): 1, ("07030", 0): 3, ("07030", 1): 2,
                   ("10003", 0): 6, ("10003", 1): 1}
    rejects = [tuple(r) for r in market.wide_rejects(_wide(spark), "sales").collect()]
    assert rejects == [("sales", "07777", 2)]


def test_distribution_shares_and_ranges(spark):
    d = market.sales_distribution(_wide(spark)).where(F.col("period") == 0).orderBy("zipcode").collect()
    assert [(r.zipcode, r.weight, round(r.share, 6), r.lo, r.hi) for r in d] == [
        ("06001", 1, 0.1, 0, 1), ("07030", 3, 0.3, 1, 4), ("10003", 6, 0.6, 4, 10)]


def test_weighted_sample_is_proportional_and_partition_independent(spark):
    dist = market.sales_distribution(_wide(spark))
    n = 20000
    a = market.weighted_sample(dist, 0, n, seed=7)
    b = market.weighted_sample(dist.repartition(5), 0, n, seed=7)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert [r[0] for r in rows_a] == list(range(n))
    counts = {}
    for _, z in rows_a:
        counts[z] = counts.get(z, 0) + 1
    for z, p in {"06001": 0.1, "07030": 0.3, "10003": 0.6}.items():
        assert abs(counts[z] - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1


def test_period_lines(spark):
    # Made-up period file lines: lost zero, carriage return, empty line.
    lines = spark.createDataFrame([("3.txt", "7030\t4\r"), ("3.txt", ""), ("12.txt", "10001\t2")],
                                  "file_name string, line string")
    got = sorted(tuple(r) for r in market.parse_period_lines(lines).collect())
    assert got == [("07030", 3, 4), ("10001", 12, 2)]


def test_catalog_is_trimmed_padded_distinct(spark):
    lines = spark.createDataFrame([(" 7030\t",), ("07030",), ("",), ("\r10001 ",)], "entry string")
    assert sorted(r.zipcode for r in market.parse_zip_catalog(lines).collect()) == ["07030", "10001"]


def test_period_files_one_sorted_file_per_period(spark, sf_small, tmp_dir):
    import os

    from zipflow.sinks.period_files import read_period_files, write_period_files
    from zipflow.sources.files import read_table

    long = market.unpivot_sales(read_table(spark, sf_small, "sales_wide"))
    out = os.path.join(tmp_dir, "periods")
    write_period_files(long, out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("period="))
    assert len(folders) == 86
    for d in folders[:5] + folders[-5:]:
        files = [f for f in os.listdir(os.path.join(out, d)) if f.endswith(".csv")]
        assert len(files) == 1
        with open(os.path.join(out, d, files[0])) as f:
            zips = [line.split("\t")[0] for line in f.read().splitlines()]
        assert zips == sorted(zips) and len(zips) == len(set(zips))
    assert read_period_files(spark, out).count() == long.count()
