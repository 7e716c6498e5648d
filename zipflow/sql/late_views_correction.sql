WITH {valid_events},
affected AS (
    SELECT DISTINCT date_trunc('hour', event_ts) AS hour FROM events
    WHERE archive_hour LIKE '2025/03/03/%' AND strftime(event_ts, '%Y/%m/%d/%H') <> archive_hour
      AND event_ts < TIMESTAMP '2025-03-04 06:00:00'
),
new_rows AS (
    SELECT house_zipcode, CAST(strftime(event_ts, '%Y%m%d%H') AS INTEGER) AS date, count(*) AS count
    FROM events WHERE archive_hour < '2025/03/04/06' AND date_trunc('hour', event_ts) IN (SELECT hour FROM affected)
    GROUP BY ALL
)
SELECT house_zipcode, date, count FROM zip_hour_views t
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.house_zipcode = t.house_zipcode AND n.date = t.date)
UNION ALL SELECT * FROM new_rows
