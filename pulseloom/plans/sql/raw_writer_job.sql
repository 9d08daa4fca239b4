-- uses: edge_objects
WITH fields(sensor, keys) AS (
    VALUES ('heartrate', ['rate', 'quality']), ('rrinterval', ['interval']),
        ('skintemperature', ['temperature']), ('accelerometer', ['x', 'y', 'z']),
        ('gyroscope', ['x', 'y', 'z']), ('barometer', ['temperature', 'airPressure']),
        ('ambientlight', ['brightness']), ('uv', ['index'])
)
SELECT message_id, concat_ws('_', 'raw', sensor, replace(k, 'airPressure', 'air_pressure')) AS metric,
    time_stamp, try_cast(j ->> k AS DOUBLE) AS metric_value, user_id, device_id, device_type,
    event_id, sensor AS event_type, training_mode
FROM edge_objects JOIN (SELECT sensor, unnest(keys) AS k FROM fields) USING (sensor)
WHERE time_stamp > 0 AND isfinite(metric_value)
    AND regexp_full_match(j ->> k, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
