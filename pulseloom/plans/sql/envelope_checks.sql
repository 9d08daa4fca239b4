-- Every failed form post and every event of the others, with the first check it fails.
WITH decoded AS (
    SELECT *, try(url_decode(replace(split_part(body, '=', 1), '+', ' '))) AS text,
        CASE WHEN json_valid(text) THEN text::JSON END AS j
    FROM envelope_requests
), posts AS (
    SELECT request_id, collector, received_ms, j,
        CASE WHEN json_type(j, 'deviceID') = 'VARCHAR' THEN j ->> 'deviceID' END AS device_id,
        CASE WHEN json_type(j, 'userID') = 'VARCHAR' THEN j ->> 'userID' END AS user_id,
        CASE WHEN body IS NULL OR body = '' OR contains(body, '&') THEN 'bad_form'
            WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN (length(device_id) > 1 AND length(user_id) > 1) IS NOT TRUE THEN 'bad_identity'
            WHEN (json_array_length(j, 'events') > 0) IS NOT TRUE THEN 'no_events' END AS reason
    FROM decoded
), events AS (
    SELECT * EXCLUDE (j, reason), unnest(j -> '$.events[*]') AS e,
        generate_subscripts(j -> '$.events[*]', 1)::INTEGER AS event_no
    FROM posts
    WHERE reason IS NULL
)
SELECT * EXCLUDE (e), e -> 'data' AS data,
    CASE WHEN json_type(e, 'eventType') = 'VARCHAR' THEN lower(e ->> 'eventType') END AS event_type,
    CASE WHEN json_type(e, 'timeStamp') LIKE '%BIGINT'
        THEN try_cast(e ->> 'timeStamp' AS BIGINT) END AS time_stamp,
    CASE WHEN json_type(e, 'trainingMode') = 'VARCHAR' AND (e ->> 'trainingMode') <> ''
        THEN lower(e ->> 'trainingMode') ELSE 'none' END AS training_mode,
    CASE WHEN (length(event_type) > 1 AND time_stamp > 0 AND len(json_keys(data)) > 0) IS NOT TRUE
            THEN 'bad_event'
        WHEN event_type NOT IN ('accelerometer', 'gyroscope', 'barometer', 'altimeter',
            'ambientlight', 'distance', 'pedometer', 'calorie', 'uv', 'heartrate', 'rrinterval',
            'skintemperature') THEN 'unknown_sensor' END AS reason
FROM events
UNION ALL BY NAME
SELECT request_id, collector, received_ms, 0 AS event_no, reason FROM posts WHERE reason IS NOT NULL
