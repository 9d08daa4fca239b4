-- Every flat post with its fields and the first check it fails.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM flat_requests
), fields AS (
    SELECT *,
        CASE WHEN json_type(j, 'userid') = 'VARCHAR' THEN j ->> 'userid' END AS user_id,
        CASE WHEN json_type(j, 'deviceid') = 'VARCHAR' THEN j ->> 'deviceid' END AS device_id,
        CASE WHEN json_type(j, 'eventtype') = 'VARCHAR' THEN lower(j ->> 'eventtype') END AS event_type,
        CASE WHEN json_type(j, 'timestamp') LIKE '%BIGINT'
            THEN try_cast(j ->> 'timestamp' AS BIGINT) END AS time_stamp,
        CASE WHEN json_type(j, 'trainingMode') = 'VARCHAR' AND (j ->> 'trainingMode') <> ''
            THEN lower(j ->> 'trainingMode') ELSE 'none' END AS training_mode,
        [CASE WHEN json_type(j, k) = 'DOUBLE' OR regexp_full_match(j ->> k, '-?(0|[1-9]\d*)')
            THEN try_cast(trunc((j ->> k)::DOUBLE) AS INTEGER) END
            FOR k IN ['rate', 'quality']] AS wholes,
        [CASE WHEN regexp_full_match(j ->> k, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN list_filter([(j ->> k)::DOUBLE], lambda v: isfinite(v))[1] END
            FOR k IN ['interval', 'temperature']] AS numbers
    FROM parsed
)
SELECT * EXCLUDE (wholes, numbers),
    CASE WHEN event_type = 'heartrate' THEN wholes[1] END AS rate,
    CASE WHEN event_type = 'heartrate' THEN wholes[2] END AS quality,
    CASE WHEN event_type = 'rrinterval' THEN numbers[1] END AS rr_interval,
    CASE WHEN event_type = 'skintemperature' THEN numbers[2] END AS temperature,
    CASE WHEN (len(json_keys(j)) > 1) IS NOT TRUE THEN 'bad_body'
        WHEN (length(user_id) > 1 AND length(device_id) > 1) IS NOT TRUE THEN 'bad_identity'
        WHEN (length(event_type) > 1 AND time_stamp > 0) IS NOT TRUE THEN 'bad_event'
        WHEN event_type NOT IN ('heartrate', 'rrinterval', 'skintemperature') THEN 'unknown_sensor'
        WHEN (rate IS NULL OR quality IS NULL) AND rr_interval IS NULL AND temperature IS NULL
            THEN 'bad_payload' END AS reason
FROM fields
