WITH {valid_events}
SELECT user_zipcode, CAST(strftime(event_ts, '%Y%m%d%H') AS INTEGER) AS date, house_zipcode, count(*) AS count
FROM events WHERE archive_hour = '2025/03/10/13' AND date_trunc('hour', event_ts) = TIMESTAMP '2025-03-10 13:00:00'
GROUP BY ALL
