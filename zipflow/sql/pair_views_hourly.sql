WITH {valid_events}
SELECT user_zipcode, house_zipcode, date_trunc('hour', event_ts) AS bucket_ts, count(*) AS views FROM events GROUP BY ALL
