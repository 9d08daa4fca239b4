-- The vector that each anchor's picks fill.
-- uses: sensor_alignment
SELECT user_id, anchor_ms AS window_ms,
    [codes[name] FOR name IN ['accelerometer', 'gyroscope', 'altimeter', 'ambientLight', 'barometer',
        'calorie', 'distance']] AS slots
FROM (
    SELECT user_id, anchor_ms, map_from_entries(list((sensor, result_code))) AS codes
    FROM sensor_alignment
    GROUP BY ALL
)
