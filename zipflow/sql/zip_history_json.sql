WITH {valid_events},
daily AS (
    SELECT house_zipcode, strftime(event_ts, '%Y%m%d') AS d, count(*) AS c FROM events GROUP BY ALL
)
SELECT house_zipcode,
       '{"jsonresponse":[' || string_agg('{"zipcode":"' || house_zipcode || '","date":"' || d || '","count":"' || c || '"}', ',' ORDER BY d) || ']}' AS json
FROM daily GROUP BY house_zipcode
