WITH {valid_events}
SELECT u.state AS user_state, h.state AS house_state, CAST(e.event_ts AS DATE) AS day, count(*) AS views
FROM events e
LEFT JOIN zip_states u ON u.zipcode = e.user_zipcode
LEFT JOIN zip_states h ON h.zipcode = e.house_zipcode
GROUP BY ALL
