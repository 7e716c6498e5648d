WITH {valid_events}
SELECT s.state, CAST(e.event_ts AS DATE) AS day, count(*) AS views
FROM events e LEFT JOIN zip_states s ON s.zipcode = e.house_zipcode GROUP BY ALL
