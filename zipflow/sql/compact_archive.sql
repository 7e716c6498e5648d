WITH {valid_events}
SELECT DISTINCT topic_partition, msg_offset, producer_key,
       coalesce(strftime(event_ts, '%Y/%m/%d/%H'), archive_hour) AS archive_hour, value
FROM archive_lines
