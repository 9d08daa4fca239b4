-- Fused moments with their alphabetical indexes, a missing one taking the row's most frequent.
-- uses: fused_moments
WITH indexed AS (
    SELECT *, [list_position(['SITTING', 'WALKING', 'WALKING_DOWN', 'WALKING_UP'], name) - 1
            FOR name IN [accelerometer, gyroscope, barometer]] AS given,
        [len([v FOR v IN given IF v = i]) FOR i IN [0, 1, 2, 3]] AS frequency,
        list_position(frequency, list_max(frequency)) - 1 AS commonest
    FROM fused_moments
)
SELECT batch_ms, user_id, time_stamp, coalesce(given[1], commonest) AS accelerometer_index,
    coalesce(given[2], commonest) AS gyroscope_index, coalesce(given[3], commonest) AS barometer_index,
    (3 - list_count(given))::INTEGER AS imputed,
    [(p IN (accelerometer_index, 4 + gyroscope_index, 8 + barometer_index))::INTEGER
        FOR p IN range(12)] AS features
FROM indexed
WHERE imputed < 3
