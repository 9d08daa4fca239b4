-- uses: edge_objects
WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY gateway, device_id, sensor
        ORDER BY received_ms, message_id) + 9) // 10 AS batch_no
    FROM edge_objects
    WHERE json_type(j, 'deviceid') = 'VARCHAR' AND sensor IN ('accelerometer', 'gyroscope',
        'altimeter', 'ambientlight', 'barometer', 'calorie', 'distance', 'uv', 'skintemperature',
        'gsr', 'heartrate', 'rrinterval')
)
SELECT gateway, device_id, sensor, batch_no, 10 AS batch_limit, count(*)::INTEGER AS messages,
    list(message_id ORDER BY received_ms, message_id) AS message_ids, min(received_ms) AS opened_ms,
    CASE WHEN count(*) = 10 THEN max(received_ms) END AS released_ms
FROM numbered
GROUP BY ALL
