WITH {valid_events}, {price_cells}
SELECT e.event_ts, e.house_zipcode, e.user_zipcode, TRY_CAST(trim(p.cell) AS DOUBLE) AS home_value
FROM events e
LEFT JOIN price_cells p ON p.zipcode = e.house_zipcode
 AND p.period = CAST((year(e.event_ts) - 2018) * 12 + month(e.event_ts) - 3 AS INTEGER)
