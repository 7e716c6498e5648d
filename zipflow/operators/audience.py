"""Who is viewing: distinct viewers, the top origin per listing ZIP, and ZIPs with the same viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipflow.functions import truncate


def distinct_viewers(events: DataFrame, grain: str = "day") -> DataFrame:
    """Distinct non-null user ids and all events per house ZIP and bucket.

    Spark plans the distinct count as a partial aggregate on
    (ZIP, bucket, user id) first, so a hot ZIP is spread over its users.
    """
    return (events.groupBy("house_zipcode", truncate("event_ts", grain).alias("bucket_ts"))
            .agg(F.count_distinct("user_id").alias("viewers"),
                 F.count(F.lit(1)).alias("events")))


def approx_distinct_viewers(events: DataFrame, grain: str = "day", rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct user ids per house ZIP and bucket.

    Fixed-size sketches merge map-side, so the cost per group does not grow
    with its viewers.  ``rsd`` 0.02 (4096 registers, 1.6 % standard error)
    keeps the 10 % error bound about six standard errors away.
    """
    return (events.groupBy("house_zipcode", truncate("event_ts", grain).alias("bucket_ts"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("viewers_est")))


def viewer_sketches(events: DataFrame, grain: str = "day") -> DataFrame:
    """A mergeable sketch of the distinct viewers per house ZIP and bucket: house_zipcode, bucket_ts, viewers.

    Sketches of 4,096 registers take at most some 2 KB each, however many viewers they stand for.
    """
    return (events.where(F.col("user_id").isNotNull())
            .groupBy("house_zipcode", truncate("event_ts", grain).alias("bucket_ts"))
            .agg(F.hll_sketch_agg("user_id", 12).alias("viewers")))


def viewers_of_periods(sketches: DataFrame, grain: str) -> DataFrame:
    """Estimated distinct viewers of longer periods (``week``, ``month``), from stored sketches alone."""
    return (sketches.groupBy("house_zipcode", F.date_trunc(grain, "bucket_ts").alias("bucket_ts"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("viewers_est")))


def co_viewed(events: DataFrame, n: int = 10, slice_size: int = 64) -> DataFrame:
    """For each house ZIP, the ``n`` ZIPs whose viewers overlap most with its own.

    Returns house_zipcode, rank, other_zipcode, common_viewers and overlap (viewers of
    both by viewers of at least one).  Ties go to the smaller ZIP text.

    A viewer's ZIPs are cut into slices, and every two slices are compared in a task
    of their own choosing: a viewer of thousands of ZIPs is spread over the cluster.
    Common viewers are counted before the shuffle, so what is shuffled is bounded by
    the pairs of ZIPs, not by the viewers.
    """
    seen = (events.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.sort_array(F.collect_set("house_zipcode")).alias("zips")))
    viewers = seen.select(F.explode("zips").alias("zip")).groupBy("zip").agg(F.count(F.lit(1)).alias("viewers"))

    last = F.floor((F.size("zips") - 1) / slice_size).cast("int")
    cut = lambda i: F.slice("zips", i * slice_size + 1, slice_size)
    firsts = seen.where(F.size("zips") > 1).select("user_id", "zips", F.explode(F.sequence(F.lit(0), last)).alias("i"))
    both = (firsts.select("user_id", "i", "zips", cut(F.col("i")).alias("left"), F.explode(F.sequence("i", last)).alias("j"))
            .select("user_id", "i", "j", "left", cut(F.col("j")).alias("right")))
    # A viewer's ZIPs are sorted, so each one meets all of a later slice, and what follows it in its own.
    later = F.when(F.col("i") < F.col("j"), F.col("right")).otherwise(F.slice("right", F.col("place") + 2, slice_size))
    pairs = (both.repartition("user_id", "i", "j").select("i", "j", F.posexplode("left").alias("place", "a"), "right")
             .select("a", F.explode(later).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_viewers")))

    of_a, of_b = (viewers.select(F.col("zip").alias(z), F.col("viewers").alias(f"viewers_{z}")) for z in "ab")
    overlap = F.col("common_viewers") / (F.col("viewers_a") + F.col("viewers_b") - F.col("common_viewers"))
    scored = pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "common_viewers", overlap.alias("overlap"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("house_zipcode"), F.col("b").alias("other_zipcode")),
                             F.struct(F.col("b").alias("house_zipcode"), F.col("a").alias("other_zipcode"))))
    best_first = Window.partitionBy("house_zipcode").orderBy(F.desc("overlap"), "other_zipcode")
    return (scored.select(ways.alias("way"), "common_viewers", "overlap").select("way.*", "common_viewers", "overlap")
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)
            .select("house_zipcode", "rank", "other_zipcode", "common_viewers", "overlap"))


def top_origin(pair_view: DataFrame) -> DataFrame:
    """Per listing ZIP and bucket, the viewer ZIP with the most views.

    Ties go to the smallest viewer ZIP text.  One aggregate: the minimum of
    (-views, user_zipcode) picks the winner without a window or a sort.
    Pairs without a viewer ZIP are ignored.
    """
    best = F.min(F.struct((-F.col("views")).alias("neg"), F.col("user_zipcode").alias("u")))
    return (pair_view.where(F.col("user_zipcode").isNotNull())
            .groupBy("house_zipcode", "bucket_ts").agg(best.alias("_b"))
            .select("house_zipcode", "bucket_ts", F.col("_b.u").alias("user_zipcode"),
                    (-F.col("_b.neg")).alias("views")))
