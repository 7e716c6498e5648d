WITH {valid_events},
new_rows AS (
    SELECT house_zipcode, CAST(strftime(event_ts, '%Y%m%d%H') AS INTEGER) AS date, count(*) AS count
    FROM events WHERE archive_hour = '2025/03/10/13' AND date_trunc('hour', event_ts) = TIMESTAMP '2025-03-10 13:00:00'
    GROUP BY ALL
)
SELECT 'zip' AS view, NULL::VARCHAR AS user_zipcode, house_zipcode, date, count FROM zip_hour_views t
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.house_zipcode = t.house_zipcode AND n.date = t.date)
UNION ALL SELECT 'zip', NULL, house_zipcode, date, count FROM new_rows
UNION ALL
SELECT 'pair', user_zipcode, house_zipcode, CAST(strftime(event_ts, '%Y%m%d%H') AS INTEGER), count(*)
FROM events WHERE archive_hour = '2025/03/10/13' AND date_trunc('hour', event_ts) = TIMESTAMP '2025-03-10 13:00:00'
GROUP BY ALL
