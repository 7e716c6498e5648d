WITH {topic_events},
stamped AS (
    SELECT value, coalesce(CASE WHEN j IS NOT NULL THEN event_ts END, received) AS t FROM topic_typed
)
SELECT strftime(t, '%Y-%m-%d') AS dt, strftime(t, '%H') AS hr, value FROM stamped
