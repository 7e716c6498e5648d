"""Monthly market tables: sales counts and typical home values per ZIP.

The wide tables have a ZIP, some descriptive columns, then one text column
per month (``mYYYY_MM``).  The month's position among those columns is its
*period*: 0 for the first month.  ZIPs are padded to five characters; a ZIP
that appears on more than one row after padding is ambiguous and is rejected
with all its rows (see :func:`wide_rejects`).

These tables are keyed by ZIP, so their size is bounded by the number of ZIP
codes times the number of months, whatever the size of the event data.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipflow.functions import pad_zip

MONTH_COLUMN = re.compile(r"^m(\d{4})_(\d{2})$")


def month_columns(wide: DataFrame) -> list[str]:
    """Month columns in positional order."""
    cols = [c for c in wide.columns if MONTH_COLUMN.match(c)]
    if not cols:
        raise ValueError("wide market table has no mYYYY_MM columns")
    return cols


def months_by_position(wide: DataFrame, ignored: int, first: tuple[int, int] = (2018, 3)) -> DataFrame:
    """A wide table with any headers, renamed to the names used here.

    The first column is the ZIP, the next ``ignored`` ones are dropped, and every
    further one is a month, counted from ``first``.
    """
    n = len(wide.columns) - 1 - ignored
    if n < 1:
        raise ValueError("wide market table has no month columns")
    start = first[0] * 12 + first[1] - 1
    months = [f"m{m // 12:04d}_{m % 12 + 1:02d}" for m in range(start, start + n)]
    dropped = [f"ignored_{i}" for i in range(ignored)]
    return wide.toDF("zipcode", *dropped, *months).drop(*dropped)


def base_month(wide: DataFrame) -> tuple[int, int]:
    """(year, month) of period 0."""
    m = MONTH_COLUMN.match(month_columns(wide)[0])
    return int(m.group(1)), int(m.group(2))


def period_of_month(ts: Column, base: tuple[int, int]) -> Column:
    """Months between ``base`` and the month of ``ts``: the market period of an event."""
    return ((F.year(ts) - base[0]) * 12 + F.month(ts) - base[1]).cast("int")


def wide_zip_counts(wide: DataFrame) -> DataFrame:
    """Rows per padded ZIP."""
    return wide.groupBy(pad_zip("zipcode").alias("zipcode")).agg(F.count(F.lit(1)).alias("row_count"))


def wide_rejects(wide: DataFrame, source: str) -> DataFrame:
    """source, zipcode, row_count for padded ZIPs on two or more rows."""
    return (wide_zip_counts(wide).where(F.col("row_count") >= 2)
            .select(F.lit(source).alias("source"), "zipcode", "row_count"))


def kept_rows(wide: DataFrame) -> DataFrame:
    """Wide rows whose padded ZIP is on exactly one row; zipcode padded."""
    once = wide_zip_counts(wide).where(F.col("row_count") == 1).select("zipcode")
    return wide.withColumn("zipcode", pad_zip("zipcode")).join(once, "zipcode", "left_semi")


def unpivot_cells(wide: DataFrame) -> DataFrame:
    """zipcode, period, cell (text): one row per kept ZIP and month column."""
    cells = F.array(*[F.col(c).cast("string") for c in month_columns(wide)])
    return (kept_rows(wide)
            .select("zipcode", F.posexplode(cells).alias("period", "cell"))
            .withColumn("period", F.col("period").cast("int")))


def sales_count(cell: Column) -> Column:
    """A sales cell as an integer; empty, null or non-numeric text counts as 0."""
    return F.coalesce(F.trim(cell).try_cast("bigint"), F.lit(0).cast("bigint"))


def home_value(cell: Column) -> Column:
    """A home-value cell as a double; empty is null."""
    return F.trim(cell).try_cast("double")


def unpivot_sales(wide: DataFrame) -> DataFrame:
    """zipcode, period, value = sales + 1, so that no ZIP has zero weight."""
    return unpivot_cells(wide).select("zipcode", "period",
                                      (sales_count(F.col("cell")) + 1).alias("value"))


def unpivot_prices(wide: DataFrame) -> DataFrame:
    """zipcode, period, value = home value (null cells kept as null)."""
    return unpivot_cells(wide).select("zipcode", "period", home_value(F.col("cell")).alias("value"))


def zip_universe(wide: DataFrame) -> DataFrame:
    """Distinct kept ZIPs, ascending."""
    return kept_rows(wide).select("zipcode").distinct().orderBy("zipcode")


def parse_period_lines(lines: DataFrame, number: str = "bigint") -> DataFrame:
    """Per-period file lines (file_name, line) -> zipcode, period, value.

    ``number`` is the type of the values: whole for sales, ``double`` for home values.
    period is the number before ``.txt`` in the file name; trailing carriage
    returns are removed, empty lines skipped, and the line split at the tab.
    """
    text = F.regexp_replace("line", r"\r+$", "")
    parts = F.split(text, "\t", 2)
    return (lines.where(text != "")
            .select(pad_zip(parts[0]).alias("zipcode"),
                    F.regexp_extract("file_name", r"(\d+)\.txt$", 1).cast("int").alias("period"),
                    F.trim(parts[1]).try_cast(number).alias("value")))


def distribution(weights: DataFrame) -> DataFrame:
    """period, zipcode, weight, share, lo, hi from (period, zipcode, weight).

    lo is the weight of the ZIPs sorting before this one in its period, so the
    ranges [lo, hi) tile [0, total) without gaps.  Both windows share one
    partitioning by period (bounded by the number of ZIPs per month).
    """
    per = Window.partitionBy("period")
    run = per.orderBy("zipcode").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weights.select(
        "period", "zipcode", "weight",
        (F.col("weight") / F.sum("weight").over(per)).alias("share"),
        (F.sum("weight").over(run) - F.col("weight")).alias("lo"),
        F.sum("weight").over(run).alias("hi"))


def sales_distribution(wide: DataFrame) -> DataFrame:
    """Share and cumulative range of each ZIP's sales weight (sales + 1) per period."""
    w = unpivot_sales(wide).select("period", "zipcode", F.col("value").alias("weight"))
    return distribution(w)


def period_sales_distribution(period_lines: DataFrame) -> DataFrame:
    """The same distribution from per-period files; repeated ZIP lines are added."""
    w = (parse_period_lines(period_lines).groupBy("period", "zipcode")
         .agg(F.sum("value").alias("weight")))
    return distribution(w)


def weighted_sample(dist: DataFrame, period: int, n: int, seed: int) -> DataFrame:
    """Draw n ZIPs with replacement in proportion to their weight in one period.

    Draw i gets the ticket ``xxhash64(seed, i) mod total``, so the result does
    not depend on partitioning.  The ticket falls in exactly one range
    [lo, hi).  Instead of a range (nested-loop) join, ticket space is cut into
    bins of equal width, each range is listed under the bins it overlaps
    (at most three times the number of ranges in all) and draws are
    equi-joined on the bin, then checked against the range.  Equal-width bins
    spread a heavy ZIP's draws over many join keys.
    """
    spark = dist.sparkSession
    ranges = dist.where(F.col("period") == F.lit(period)).select("zipcode", "lo", "hi")
    # Period total and bin width are scalar subqueries: computed once, no join.
    total = ranges.select(F.max("hi")).scalar()
    n_ranges = ranges.select(F.count(F.lit(1))).scalar()
    width = F.greatest(F.lit(1).cast("bigint"), F.ceil(total / n_ranges).cast("bigint"))
    first_bin = F.floor(F.col("lo") / width).cast("bigint")
    last_bin = F.floor((F.col("hi") - 1) / width).cast("bigint")
    binned = ranges.select("zipcode", "lo", "hi",
                           F.explode(F.sequence(first_bin, last_bin)).alias("bin"))
    draws = (spark.range(n).withColumnRenamed("id", "draw_id")
             .withColumn("ticket", F.pmod(F.xxhash64(F.lit(seed), F.col("draw_id")), total))
             .withColumn("bin", F.floor(F.col("ticket") / width).cast("bigint")))
    return (draws.join(binned, "bin")
            .where((F.col("ticket") >= F.col("lo")) & (F.col("ticket") < F.col("hi")))
            .select("draw_id", "zipcode"))


def attach_home_value(events: DataFrame, price_wide: DataFrame, most_broadcast: int = 1_000_000,
                      salts: int = 64) -> DataFrame:
    """Each event with the home value of its listing ZIP in the event's month (or null).

    The price cells are counted first and broadcast only up to ``most_broadcast``
    of them.  A larger price table is joined by a shuffle, in which every ZIP's
    events are spread over ``salts`` groups, so a busy ZIP never fills one task.
    """
    base = base_month(price_wide)
    prices = unpivot_prices(price_wide).select(
        F.col("zipcode").alias("house_zipcode"), "period", F.col("value").alias("home_value"))
    dated = events.withColumn("period", period_of_month(F.col("event_ts"), base))
    if price_wide.count() * len(month_columns(price_wide)) <= most_broadcast:
        joined = dated.join(F.broadcast(prices), ["house_zipcode", "period"], "left")
    else:
        salted = dated.withColumn("salt", F.pmod(F.xxhash64("event_ts", "user_id"), F.lit(salts)))
        copies = prices.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))))
        joined = salted.join(copies.hint("merge"), ["house_zipcode", "period", "salt"], "left")
    return joined.select("event_ts", "house_zipcode", "user_zipcode", "home_value")


def monthly_views_with_market(monthly_views: DataFrame, sales_wide: DataFrame,
                              price_wide: DataFrame) -> DataFrame:
    """Monthly views (house_zipcode, bucket_ts, views) beside that month's sales and home value.

    sales is the raw cell (empty is 0) and null when the ZIP or month is
    absent; home_value is null when empty or absent.
    """
    base = base_month(sales_wide)
    pbase = base_month(price_wide)
    sales = unpivot_cells(sales_wide).select(
        F.col("zipcode").alias("house_zipcode"), "period", sales_count(F.col("cell")).alias("sales"))
    prices = unpivot_cells(price_wide).select(
        F.col("zipcode").alias("house_zipcode"), F.col("period").alias("pperiod"),
        home_value(F.col("cell")).alias("home_value"))
    v = (monthly_views
         .withColumn("period", period_of_month(F.col("bucket_ts"), base))
         .withColumn("pperiod", period_of_month(F.col("bucket_ts"), pbase)))
    return (v.join(sales, ["house_zipcode", "period"], "left")
            .join(prices, ["house_zipcode", "pperiod"], "left")
            .select("house_zipcode", F.to_date("bucket_ts").alias("month"), "views", "sales",
                    "home_value"))


def parse_zip_catalog(lines: DataFrame, entry: str = "entry") -> DataFrame:
    """Catalog lines -> distinct padded ZIPs (whitespace stripped, empty lines skipped)."""
    text = F.regexp_replace(F.col(entry), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return lines.select(text.alias("z")).where(F.col("z") != "").select(
        pad_zip("z").alias("zipcode")).distinct()
