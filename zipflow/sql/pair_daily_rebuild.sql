WITH {valid_events},
new_rows AS (
    SELECT user_zipcode, CAST(strftime(event_ts, '%Y%m%d') AS INTEGER) AS date, house_zipcode, count(*) AS count FROM events GROUP BY ALL
)
SELECT user_zipcode, date, house_zipcode, count FROM pair_day_views t
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.user_zipcode IS NOT DISTINCT FROM t.user_zipcode
                  AND n.house_zipcode = t.house_zipcode AND n.date = t.date)
UNION ALL SELECT * FROM new_rows
