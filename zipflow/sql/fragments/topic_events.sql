topic_values AS (
    SELECT "partition", "offset", CAST(timezone('UTC', "timestamp") AS TIMESTAMP) AS received,
           decode(value) AS value
    FROM view_topic
),
topic_json AS (
    SELECT *, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
    FROM topic_values
),
topic_fields AS (
    SELECT *,
           json_extract_string(j, '$.timestamp') AS raw_ts,
           json_extract_string(j, '$.user.id') AS raw_user_id,
           json_extract_string(j, '$.user.zipcode') AS raw_user_zip,
           json_extract_string(j, '$.house.zipcode') AS raw_house_zip,
           json_extract_string(j, '$.house.price') AS raw_price
    FROM topic_json
),
topic_typed AS (
    SELECT *,
           try_strptime(nullif(regexp_extract(raw_ts, '(\d{8}-\d{6})', 1), ''), '%Y%m%d-%H%M%S') AS event_ts,
           coalesce(nullif(regexp_extract(raw_user_zip, '\{(\d+)\}', 1), ''), raw_user_zip) AS u_user_zip,
           coalesce(nullif(regexp_extract(raw_house_zip, '\{(\d+)\}', 1), ''), raw_house_zip) AS u_house_zip,
           coalesce(nullif(regexp_extract(raw_price, '\{(\d+)\}', 1), ''), raw_price) AS u_price
    FROM topic_fields
),
topic_lines AS (
    SELECT "partition", "offset", received, value, event_ts,
           raw_user_id AS user_id,
           CASE WHEN length(u_user_zip) < 5 THEN lpad(u_user_zip, 5, '0') ELSE u_user_zip END AS user_zipcode,
           CASE WHEN length(u_house_zip) < 5 THEN lpad(u_house_zip, 5, '0') ELSE u_house_zip END AS house_zipcode,
           CASE WHEN regexp_full_match(u_price, '[0-9]+') THEN TRY_CAST(u_price AS BIGINT) END AS price,
           CASE WHEN j IS NULL THEN 'bad_json'
                WHEN event_ts IS NULL THEN 'bad_time'
                WHEN raw_house_zip IS NULL OR raw_house_zip = '' THEN 'no_house_zip' END AS reason
    FROM topic_typed
),
topic_events AS (
    SELECT * FROM topic_lines WHERE reason IS NULL
),
live_counts AS (
    SELECT house_zipcode, date_trunc('second', event_ts) AS bucket_ts, count(*) AS views
    FROM topic_events GROUP BY ALL
)
