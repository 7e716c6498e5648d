WITH {valid_events},
new_rows AS (
    SELECT house_zipcode, CAST(strftime(event_ts, '%Y%m%d%H') AS INTEGER) AS date, count(*) AS count FROM events GROUP BY ALL
),
new_pairs AS (
    SELECT user_zipcode, CAST(strftime(event_ts, '%Y%m%d') AS INTEGER) AS date, house_zipcode, count(*) AS count FROM events GROUP BY ALL
)
SELECT 'zip_hour' AS view, NULL::VARCHAR AS user_zipcode, house_zipcode, date, count FROM zip_hour_views t
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.house_zipcode = t.house_zipcode AND n.date = t.date)
UNION ALL SELECT 'zip_hour', NULL, house_zipcode, date, count FROM new_rows
UNION ALL
SELECT 'zip_day', NULL, house_zipcode, CAST(strftime(event_ts, '%Y%m%d') AS INTEGER), count(*) FROM events GROUP BY ALL
UNION ALL
SELECT 'pair_hour', user_zipcode, house_zipcode, CAST(strftime(event_ts, '%Y%m%d%H') AS INTEGER), count(*) FROM events GROUP BY ALL
UNION ALL
SELECT 'pair_day', user_zipcode, house_zipcode, date, count FROM pair_day_views t
WHERE NOT EXISTS (SELECT 1 FROM new_pairs n WHERE n.user_zipcode IS NOT DISTINCT FROM t.user_zipcode
                  AND n.house_zipcode = t.house_zipcode AND n.date = t.date)
UNION ALL SELECT 'pair_day', user_zipcode, house_zipcode, date, count FROM new_pairs
