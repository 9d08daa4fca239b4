-- uses: flat_collector_job, envelope_readings, edge_objects
SELECT sensor,
    CASE WHEN sensor IN ('skintemperature', 'heartrate', 'gsr', 'rrinterval') THEN 'physiological'
        WHEN sensor IN ('accelerometer', 'gyroscope', 'altimeter', 'ambientlight', 'barometer',
            'calorie', 'distance', 'uv', 'contact', 'pedometer') THEN 'activity' END AS family,
    count(*) FILTER (path = 'flat') AS flat_rows, count(*) FILTER (path = 'envelope') AS envelope_rows,
    count(*) FILTER (path = 'edge') AS edge_rows, count(DISTINCT user_id) AS users
FROM (
    SELECT 'flat' AS path, event_type AS sensor, user_id FROM flat_collector_job
    UNION ALL
    SELECT 'envelope', event_type, user_id FROM envelope_readings
    UNION ALL
    SELECT 'edge', sensor, if(json_exists(j, 'userid'), nullif(user_id, ''), NULL)
    FROM edge_objects
    WHERE sensor <> ''
)
GROUP BY sensor
