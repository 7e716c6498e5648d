WITH {topic_events}
SELECT house_zipcode, bucket_ts, views FROM live_counts WHERE bucket_ts > TIMESTAMP '2025-03-28 23:30:00' - INTERVAL 120 SECOND
