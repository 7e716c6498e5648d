WITH {topic_events}
SELECT user_zipcode, house_zipcode, date_trunc('second', event_ts) AS bucket_ts, count(*) AS views FROM topic_events GROUP BY ALL
