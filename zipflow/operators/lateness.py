"""How many valid lines landed outside their event hour's archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipflow.functions import truncate
from zipflow.sources.archive import folder_time


def late_line_counts(events_with_folder: DataFrame) -> DataFrame:
    """event_hour, total, late, early from valid lines carrying ``archive_hour``.

    A line is late when its folder is after its event hour and early when
    before.  total - late - early is what that hour's refresh counts.
    """
    hour = truncate("event_ts", "hour")
    folder = folder_time(F.col("archive_hour"))
    return (events_with_folder
            .select(hour.alias("event_hour"), (folder > hour).alias("is_late"),
                    (folder < hour).alias("is_early"))
            .groupBy("event_hour")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count(F.when(F.col("is_late"), 1)).alias("late"),
                 F.count(F.when(F.col("is_early"), 1)).alias("early")))
