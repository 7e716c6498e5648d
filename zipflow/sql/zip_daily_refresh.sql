WITH {valid_events}
SELECT house_zipcode, CAST(strftime(event_ts, '%Y%m%d') AS INTEGER) AS date, count(*) AS count
FROM events WHERE archive_hour LIKE '2025/03/10/%' AND date_trunc('day', event_ts) = TIMESTAMP '2025-03-10 00:00:00'
GROUP BY ALL
