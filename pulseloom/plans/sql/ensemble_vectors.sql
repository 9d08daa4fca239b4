-- uses: predictions_latest
SELECT user_id, time_stamp // 10000 * 10000 AS window_ms, max(time_stamp) AS last_time_stamp,
    arg_max(result_code, time_stamp) FILTER (sensor = 'accelerometer') AS accelerometer,
    arg_max(result_code, time_stamp) FILTER (sensor = 'gyroscope') AS gyroscope,
    arg_max(result_code, time_stamp) FILTER (sensor = 'altimeter') AS altimeter,
    arg_max(result_code, time_stamp) FILTER (sensor = 'ambientLight') AS ambient_light,
    arg_max(result_code, time_stamp) FILTER (sensor = 'barometer') AS barometer,
    arg_max(result_code, time_stamp) FILTER (sensor = 'calorie') AS calorie,
    arg_max(result_code, time_stamp) FILTER (sensor = 'distance') AS distance
FROM predictions_latest
WHERE sensor IN ('accelerometer', 'gyroscope', 'altimeter', 'ambientLight', 'barometer', 'calorie',
    'distance')
GROUP BY ALL
