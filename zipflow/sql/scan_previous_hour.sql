SELECT msg_offset, topic_partition, value FROM view_archive WHERE archive_hour = '2025/03/10/13'
