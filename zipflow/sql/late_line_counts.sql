WITH {valid_events},
hours AS (
    SELECT date_trunc('hour', event_ts) AS event_hour, strptime(archive_hour, '%Y/%m/%d/%H') AS folder FROM events
)
SELECT event_hour, count(*) AS total, count(*) FILTER (WHERE folder > event_hour) AS late,
       count(*) FILTER (WHERE folder < event_hour) AS early
FROM hours GROUP BY event_hour
