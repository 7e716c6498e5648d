SELECT msg_offset, topic_partition, archive_hour, value FROM view_archive WHERE archive_hour LIKE '2025/03/10/%'
