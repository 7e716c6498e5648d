WITH {valid_events}
SELECT user_zipcode, count(*) AS views FROM events WHERE date_trunc('hour', event_ts) = TIMESTAMP '2025-03-10 13:00:00' AND house_zipcode = '14509' GROUP BY ALL
