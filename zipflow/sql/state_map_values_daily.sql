WITH {valid_events},
counts AS (
    SELECT house_zipcode, count(*) AS views FROM events WHERE date_trunc('day', event_ts) = TIMESTAMP '2025-03-10 00:00:00' GROUP BY ALL
)
SELECT s.zipcode, c.views FROM zip_states s LEFT JOIN counts c ON c.house_zipcode = s.zipcode WHERE s.state = 'CT'
