WITH {valid_events},
series AS (
    SELECT date_trunc('hour', event_ts) AS hour, count(*) AS views FROM events WHERE house_zipcode = '14509' GROUP BY ALL
)
SELECT epoch_ms(hour) AS epoch_ms, views FROM series
WHERE hour >= (SELECT max(hour) FROM series) - INTERVAL 7 DAY
ORDER BY epoch_ms
