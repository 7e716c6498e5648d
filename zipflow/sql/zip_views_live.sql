WITH {topic_events}
SELECT house_zipcode, bucket_ts, views FROM live_counts
