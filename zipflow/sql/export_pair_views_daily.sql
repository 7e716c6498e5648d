WITH {valid_events}
SELECT user_zipcode, CAST(strftime(event_ts, '%Y%m%d') AS INTEGER) AS date, house_zipcode, count(*) AS count FROM events GROUP BY ALL
