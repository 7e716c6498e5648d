WITH {valid_events}
SELECT DISTINCT raw_ts AS raw, event_ts FROM archive_typed WHERE j IS NOT NULL AND raw_ts IS NOT NULL
