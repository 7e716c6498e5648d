"""Fixed schemas: nothing is inferred from the data."""

from pyspark.sql import types as T

# A record as a Kafka source (or a Parquet copy of a topic) delivers it.
TOPIC_RECORD = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Archived lines in table form: one row per landed line.
ARCHIVE_LINE = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("producer_key", T.StringType()),
    T.StructField("archive_hour", T.StringType()),
    T.StructField("value", T.StringType()),
])

ACTIVITY = T.StructType([
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_zipcode", T.StringType()),
    T.StructField("house_zipcode", T.StringType()),
    T.StructField("price", T.LongType()),
])

# Exported store layouts (integer date keys).
ZIP_EXPORT = T.StructType([
    T.StructField("house_zipcode", T.StringType()),
    T.StructField("date", T.IntegerType()),
    T.StructField("count", T.LongType()),
])

PAIR_EXPORT = T.StructType([
    T.StructField("user_zipcode", T.StringType()),
    T.StructField("date", T.IntegerType()),
    T.StructField("house_zipcode", T.StringType()),
    T.StructField("count", T.LongType()),
])

# Which archive folders hold lines of which event hour.
FOLDER_INDEX = T.StructType([
    T.StructField("archive_hour", T.StringType()),
    T.StructField("event_hour", T.TimestampType()),
])

QUARANTINE = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("archive_hour", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])
