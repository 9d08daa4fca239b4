WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS whole,
        if(json_type(whole) = 'ARRAY', whole -> 0, whole) AS j, j ->> 'result' AS result,
        ['SITTING', 'WALKING', 'WALKING_UP', 'WALKING_DOWN'] AS classes
    FROM ensemble_messages
)
SELECT message_id, received_ms, j ->> 'eventId' AS event_id, j ->> 'processor_name' AS processor_name,
    split_part(processor_name, '_', -1) AS sensor, j ->> 'userid' AS user_id,
    try_cast(j ->> 'time_stamp' AS BIGINT) AS time_stamp,
    CASE WHEN regexp_full_match(result, '[0-3](\.\d+)?') THEN result[1]::INTEGER
        ELSE list_position(classes, result) - 1 END AS result_code,
    classes[result_code + 1] AS result_label
FROM parsed
WHERE NOT json_exists(j, 'control_msg') AND json_type(j, 'eventId') = 'VARCHAR'
    AND json_type(j, 'processor_name') = 'VARCHAR' AND json_type(j, 'userid') = 'VARCHAR'
    AND json_type(j, 'time_stamp') LIKE '%BIGINT' AND time_stamp > 0
    AND (result IS NULL OR result_code IS NOT NULL)
