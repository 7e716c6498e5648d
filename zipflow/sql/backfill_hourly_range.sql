WITH {valid_events},
new_rows AS (
    SELECT house_zipcode, CAST(strftime(event_ts, '%Y%m%d%H') AS INTEGER) AS date, count(*) AS count
    FROM events
    WHERE strftime(event_ts, '%Y/%m/%d/%H') = archive_hour
      AND event_ts >= TIMESTAMP '2025-03-01 00:00:00' AND event_ts < TIMESTAMP '2025-03-29 00:00:00'
    GROUP BY ALL
)
SELECT house_zipcode, date, count FROM zip_hour_views t
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.house_zipcode = t.house_zipcode AND n.date = t.date)
UNION ALL SELECT * FROM new_rows
