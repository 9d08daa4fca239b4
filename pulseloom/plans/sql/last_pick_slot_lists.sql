-- The vector that each user's last pick of every sensor fills.
-- uses: sensor_alignment
WITH last_picks AS (
    SELECT user_id, sensor, count(*) AS picks, last(result_code ORDER BY round_no) AS code
    FROM sensor_alignment
    GROUP BY ALL
), users AS (
    SELECT user_id, sum(picks)::BIGINT AS picks, map_from_entries(list((sensor, code))) AS codes
    FROM last_picks
    GROUP BY ALL
)
SELECT user_id, 0 AS window_ms, picks,
    [codes[name] FOR name IN ['accelerometer', 'gyroscope', 'altimeter', 'ambientLight', 'barometer',
        'calorie', 'distance']] AS slots
FROM users
