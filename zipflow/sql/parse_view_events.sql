WITH {valid_events}
SELECT event_ts, user_id, user_zipcode, house_zipcode, price FROM events
