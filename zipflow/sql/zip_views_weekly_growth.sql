WITH {valid_events},
weekly AS (
    SELECT house_zipcode, CAST(event_ts AS DATE) - CAST((dayofweek(event_ts) + 1) % 7 AS INTEGER) AS week_start, count(*) AS n
    FROM events GROUP BY ALL
),
weeks AS (SELECT DISTINCT week_start FROM weekly),
grid AS (SELECT * FROM (SELECT DISTINCT house_zipcode FROM weekly), weeks),
joined AS (
    SELECT g.house_zipcode, g.week_start, coalesce(c.n, 0) AS views, coalesce(p.n, 0) AS before,
           g.week_start - 7 IN (SELECT week_start FROM weeks) AS known
    FROM grid g
    LEFT JOIN weekly c ON c.house_zipcode = g.house_zipcode AND c.week_start = g.week_start
    LEFT JOIN weekly p ON p.house_zipcode = g.house_zipcode AND p.week_start = g.week_start - 7
    WHERE c.n IS NOT NULL OR p.n IS NOT NULL
),
compared AS (
    SELECT house_zipcode, week_start, views, CASE WHEN known THEN before END AS previous_views FROM joined
)
SELECT *, views - previous_views AS change, (views - previous_views) / nullif(previous_views, 0) AS growth FROM compared
