WITH {valid_events}
SELECT house_zipcode, count(*) AS views FROM events WHERE date_trunc('hour', event_ts) = TIMESTAMP '2025-03-10 13:00:00' AND house_zipcode IN (SELECT zipcode FROM zip_states WHERE state = 'NJ') GROUP BY ALL
