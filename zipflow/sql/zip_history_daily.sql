WITH {valid_events}
SELECT epoch_ms(date_trunc('day', event_ts)) AS epoch_ms, count(*) AS views FROM events WHERE house_zipcode = '14509' GROUP BY ALL ORDER BY epoch_ms
