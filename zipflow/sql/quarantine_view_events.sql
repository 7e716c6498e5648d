WITH {valid_events}
SELECT msg_offset, topic_partition, value, reason FROM archive_lines WHERE reason IS NOT NULL
