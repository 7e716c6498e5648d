WITH {topic_events},
hourly AS (SELECT *, CAST(strftime(event_ts, '%Y%m%d%H') AS INTEGER) AS date FROM topic_events),
zip_rows AS (SELECT house_zipcode, date, count(*) AS count FROM hourly GROUP BY ALL)
SELECT 'zip' AS view, NULL::VARCHAR AS user_zipcode, house_zipcode, date, count FROM zip_hour_views t
WHERE NOT EXISTS (SELECT 1 FROM zip_rows n WHERE n.house_zipcode = t.house_zipcode AND n.date = t.date)
UNION ALL SELECT 'zip', NULL, house_zipcode, date, count FROM zip_rows
UNION ALL SELECT 'pair', user_zipcode, house_zipcode, date, count(*) FROM hourly GROUP BY ALL
