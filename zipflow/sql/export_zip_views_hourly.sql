WITH {valid_events}
SELECT house_zipcode, CAST(strftime(event_ts, '%Y%m%d%H') AS INTEGER) AS date, count(*) AS count FROM events GROUP BY ALL
