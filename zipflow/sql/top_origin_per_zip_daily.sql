WITH {valid_events},
pairs AS (
    SELECT house_zipcode, CAST(event_ts AS DATE) AS day, user_zipcode, count(*) AS views
    FROM events WHERE user_zipcode IS NOT NULL GROUP BY ALL
)
SELECT house_zipcode, day, arg_min(user_zipcode, (-views, user_zipcode)) AS user_zipcode, max(views) AS views
FROM pairs GROUP BY house_zipcode, day
