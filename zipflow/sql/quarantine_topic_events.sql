WITH {topic_events}
SELECT "partition", "offset", value, reason FROM topic_lines WHERE reason IS NOT NULL
