WITH {valid_events}
SELECT user_zipcode, house_zipcode, date_trunc('day', event_ts) AS bucket_ts, count(*) AS views FROM events GROUP BY ALL
