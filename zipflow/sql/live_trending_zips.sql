WITH {topic_events},
windows AS (
    SELECT date_trunc('minute', event_ts) + to_minutes(CAST(m AS INTEGER)) AS window_end, house_zipcode, count(*) AS views
    FROM topic_events, range(1, 6) AS r(m) GROUP BY ALL
)
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY views DESC, house_zipcode) AS INTEGER) AS rank,
       house_zipcode, views
FROM windows QUALIFY rank <= 10
