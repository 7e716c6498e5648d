"""File readers give the same rows as the table copies of the same files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import rows_of
from zipflow.operators import market
from zipflow.sources.files import (read_catalog_lines, read_period_lines, read_table,
                                   read_wide_market)


def test_wide_market_tsv_matches_table(spark, sf_small, tmp_dir):
    wide = read_table(spark, sf_small, "sales_wide")
    path = os.path.join(tmp_dir, "sales_tsv")
    wide.coalesce(1).write.option("sep", "\t").option("header", True).csv(path)
    from_file = read_wide_market(spark, path)
    assert rows_of(market.unpivot_sales(from_file)) == rows_of(market.unpivot_sales(wide))
    assert rows_of(market.wide_rejects(from_file, "sales")) == rows_of(market.wide_rejects(wide, "sales"))


def test_period_files_match_table(spark, sf_small, tmp_dir):
    lines = read_table(spark, sf_small, "period_files")
    root = os.path.join(tmp_dir, "periods")
    os.makedirs(root)
    for name in ("0.txt", "12.txt", "71.txt"):
        rows = lines.where(F.col("file_name") == name).orderBy("line_no").collect()
        with open(os.path.join(root, name), "w", newline="") as f:
            f.write("\n".join(r.line for r in rows) + "\n")
    from_files = market.parse_period_lines(read_period_lines(spark, root))
    want = market.parse_period_lines(lines.where(F.col("file_name").isin("0.txt", "12.txt", "71.txt")))
    assert rows_of(from_files) == rows_of(want)


def test_catalog_file_split_on_carriage_returns(spark, tmp_dir):
    path = os.path.join(tmp_dir, "zipcodes.txt")
    with open(path, "w", newline="") as f:
        f.write("7030\r 08674\r\r10001\t\r07030\r")
    got = sorted(r.zipcode for r in market.parse_zip_catalog(read_catalog_lines(spark, path)).collect())
    assert got == ["07030", "08674", "10001"]
