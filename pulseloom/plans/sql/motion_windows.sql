-- The windows of raw readings that the per-sensor classifiers answer, with their labels.
-- uses: envelope_readings
WITH modes AS (
    SELECT user_id, event_type AS sensor, time_stamp // 10000 * 10000 AS window_ms,
        upper(training_mode) AS mode, count(*) AS n
    FROM envelope_readings
    WHERE event_type IN ('accelerometer', 'gyroscope', 'barometer')
    GROUP BY ALL
)
SELECT user_id, sensor, window_ms, sum(n)::BIGINT AS readings,
    first(mode ORDER BY n DESC, mode)
        FILTER (mode IN ('SITTING', 'WALKING', 'WALKING_UP', 'WALKING_DOWN')) AS true_activity,
    window_ms % 50000 = 0 AS held_out
FROM modes
GROUP BY user_id, sensor, window_ms
