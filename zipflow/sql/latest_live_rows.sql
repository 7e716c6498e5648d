WITH {topic_events}
SELECT house_zipcode, bucket_ts, views FROM live_counts ORDER BY bucket_ts DESC, house_zipcode LIMIT 20
