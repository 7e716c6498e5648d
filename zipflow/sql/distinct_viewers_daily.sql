WITH {valid_events}
SELECT house_zipcode, CAST(event_ts AS DATE) AS day, count(DISTINCT user_id) AS viewers, count(*) AS events
FROM events GROUP BY ALL
