-- Lists every tick and looks up its anchor.
-- uses: predictions_latest
WITH sensors AS (
    SELECT user_id, sensor, count(*) AS n, min(time_stamp) AS first_ms, max(time_stamp) AS last_ms
    FROM predictions_latest
    WHERE sensor IN ('accelerometer', 'barometer', 'gyroscope')
    GROUP BY ALL
), slowest AS (
    SELECT *, min(first_ms) FILTER (sensor = 'accelerometer') OVER person AS origin_ms
    FROM sensors
    WINDOW person AS (PARTITION BY user_id)
    QUALIFY count(*) OVER person = 3 AND row_number() OVER (person ORDER BY n, sensor) = 1
), ticks AS (
    SELECT *, unnest(generate_series(origin_ms + 10000, last_ms, 10000)) AS tick_ms FROM slowest
), served AS (
    SELECT t.user_id, coalesce(p.time_stamp, first_ms) AS anchor_ms, origin_ms,
        t.sensor AS anchor_sensor, count(*) AS ticks
    FROM ticks t ASOF LEFT JOIN predictions_latest p
        ON p.user_id = t.user_id AND p.sensor = t.sensor AND p.time_stamp < t.tick_ms
    GROUP BY ALL
)
SELECT user_id, anchor_ms, row_number() OVER (PARTITION BY user_id ORDER BY anchor_ms) AS round_no,
    origin_ms, anchor_sensor, ticks
FROM served
