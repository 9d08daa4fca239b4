-- Edge messages that are JSON objects with a string type, with their sensor, time and tags.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM edge_messages
), named AS (
    SELECT *, lower(regexp_replace(j ->> 'eventtype', '^\s+|\s+$', '', 'g')) AS name,
        [CASE WHEN NOT json_exists(j, k) THEN 'NA' WHEN json_type(j, k) = 'VARCHAR' THEN j ->> k END
            FOR k IN ['eventId', 'deviceType', 'deviceid', 'userid', 'trainingMode']] AS tags
    FROM parsed
    WHERE json_type(j, 'eventtype') = 'VARCHAR'
)
SELECT message_id, gateway, topic, received_ms, j, if(name = 'accel', 'accelerometer', name) AS sensor,
    tags[1] AS event_id, tags[2] AS device_type, tags[3] AS device_id, tags[4] AS user_id,
    tags[5] AS training_mode,
    CASE WHEN json_type(j, 'timestamp') LIKE '%BIGINT'
        THEN try_cast(j ->> 'timestamp' AS BIGINT) END AS time_stamp
FROM named
