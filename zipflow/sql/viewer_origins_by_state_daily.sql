WITH {valid_events}
SELECT user_zipcode, count(*) AS views FROM events WHERE date_trunc('day', event_ts) = TIMESTAMP '2025-03-10 00:00:00' AND house_zipcode = '14509' AND user_zipcode IN (SELECT zipcode FROM zip_states WHERE state = 'NY') GROUP BY ALL
