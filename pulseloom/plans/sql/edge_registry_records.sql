-- uses: edge_objects
WITH typed AS (
    SELECT *,
        [CASE WHEN json_type(j, k) = 'DOUBLE' OR regexp_full_match(j ->> k, '-?(0|[1-9]\d*)')
            THEN try_cast(trunc((j ->> k)::DOUBLE) AS INTEGER) END
            FOR k IN ['rate', 'quality']] AS wholes,
        [CASE WHEN regexp_full_match(j ->> k, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN list_filter([(j ->> k)::DOUBLE], lambda v: isfinite(v))[1] END
            FOR k IN ['interval', 'temperature']] AS numbers
    FROM edge_objects
    WHERE sensor IN ('heartrate', 'rrinterval', 'skintemperature')
)
SELECT message_id, sensor, event_id, device_type, device_id, user_id, training_mode, time_stamp,
    CASE WHEN sensor = 'heartrate' THEN wholes[1] END AS rate,
    CASE WHEN sensor = 'heartrate' THEN wholes[2] END AS quality,
    CASE WHEN sensor = 'rrinterval' THEN numbers[1] END AS rr_interval,
    CASE WHEN sensor = 'skintemperature' THEN numbers[2] END AS temperature
FROM typed
