WITH {topic_events}
SELECT house_zipcode, bucket_ts, strftime(bucket_ts, '%H:%M:%S') AS clock, views FROM live_counts
WHERE bucket_ts BETWEEN TIMESTAMP '2025-03-28 23:00:02' - INTERVAL 5 SECOND AND TIMESTAMP '2025-03-28 23:00:02'
ORDER BY bucket_ts DESC, house_zipcode LIMIT 20
