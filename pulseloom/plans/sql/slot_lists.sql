-- The vectors that forests score, with their slots as a list.
-- uses: ensemble_vectors
SELECT user_id, window_ms,
    [accelerometer, gyroscope, altimeter, ambient_light, barometer, calorie, distance] AS slots
FROM ensemble_vectors
