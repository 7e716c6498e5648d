WITH {topic_events}
SELECT event_ts, user_id, user_zipcode, house_zipcode, price, received FROM topic_events
