WITH {valid_events},
hourly AS (
    SELECT house_zipcode, epoch_ms(date_trunc('hour', event_ts)) AS epoch_ms, count(*) AS views FROM events GROUP BY ALL
)
SELECT house_zipcode, list({'epoch_ms': epoch_ms, 'views': views} ORDER BY epoch_ms) AS points FROM hourly GROUP BY house_zipcode
