WITH {valid_events},
new_rows AS (
    SELECT user_zipcode, CAST(strftime(event_ts, '%Y%m%d') AS INTEGER) AS date, house_zipcode, count(*) AS count
    FROM events WHERE archive_hour LIKE '2025/03/10/%' AND date_trunc('day', event_ts) = TIMESTAMP '2025-03-10 00:00:00'
    GROUP BY ALL
),
pair_after AS (
SELECT user_zipcode, date, house_zipcode, count FROM pair_day_views t
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.user_zipcode IS NOT DISTINCT FROM t.user_zipcode
                  AND n.house_zipcode = t.house_zipcode AND n.date = t.date)
UNION ALL SELECT * FROM new_rows
)
SELECT 'pair' AS view, user_zipcode, house_zipcode, date, count FROM pair_after
UNION ALL
SELECT 'zip', NULL, house_zipcode, date, sum(count)::BIGINT FROM new_rows GROUP BY house_zipcode, date
