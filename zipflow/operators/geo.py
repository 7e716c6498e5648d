"""State-level views: filtering by state, map values and state totals.

``zip_states`` is a ZIP dimension (zipcode, state, county), one row per ZIP.
It is joined without a broadcast hint: its size is bounded by the number of
ZIP codes, and Spark (statically, then AQE at run time) broadcasts it only
when the measured size is under the broadcast threshold, falling back to a
shuffle join otherwise.  Counts are aggregated before any join, so a hot ZIP
contributes one row per bucket, never one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def state_zips(zip_states: DataFrame, state: str) -> DataFrame:
    """The ZIPs listed under one state (exact match)."""
    return zip_states.where(F.col("state") == F.lit(state)).select("zipcode")


def filter_by_state(df: DataFrame, zip_col: str, zip_states: DataFrame, state: str) -> DataFrame:
    """Keep rows whose ``zip_col`` is listed under ``state`` (a left semi join)."""
    zips = state_zips(zip_states, state).withColumnRenamed("zipcode", zip_col)
    return df.join(zips, zip_col, "left_semi")


def state_map_values(counts: DataFrame, zip_states: DataFrame, state: str,
                     zip_col: str = "house_zipcode") -> DataFrame:
    """Every ZIP of the state with its count; ZIPs without views get null (not 0)."""
    c = counts.select(F.col(zip_col).alias("zipcode"), "views")
    return state_zips(zip_states, state).join(c, "zipcode", "left").select("zipcode", "views")


def state_totals(view: DataFrame, zip_states: DataFrame) -> DataFrame:
    """Views per state and bucket; ZIPs absent from the dimension form the null state."""
    dim = zip_states.select(F.col("zipcode").alias("house_zipcode"), "state")
    return (view.join(dim, "house_zipcode", "left")
            .groupBy("state", "bucket_ts").agg(F.sum("views").alias("views")))


def state_flows(pair_view: DataFrame, zip_states: DataFrame) -> DataFrame:
    """Views from viewer state to listing state per bucket.

    The pair view is already aggregated, so each side's join to the ZIP
    dimension sees one row per (pair, bucket).  ZIPs the dimension lacks,
    and missing viewer ZIPs, fall in the null state.
    """
    viewer = zip_states.select(F.col("zipcode").alias("user_zipcode"), F.col("state").alias("user_state"))
    listing = zip_states.select(F.col("zipcode").alias("house_zipcode"), F.col("state").alias("house_state"))
    return (pair_view.join(viewer, "user_zipcode", "left").join(listing, "house_zipcode", "left")
            .groupBy("user_state", "house_state", "bucket_ts").agg(F.sum("views").alias("views")))
