-- uses: answers
WITH punctual AS (
    SELECT user_id, split_part(processor_name, '_', -1) AS sensor, time_stamp, event_id, result_code
    FROM answers
    WHERE result_code IS NOT NULL AND received_ms - time_stamp <= 60000
    QUALIFY row_number() OVER (PARTITION BY user_id, sensor, time_stamp
        ORDER BY received_ms DESC, message_id DESC) = 1
), ticks AS (
    SELECT user_id, min(time_stamp) FILTER (sensor = 'barometer') AS first_ms,
        generate_series(min(time_stamp) FILTER (sensor = 'accelerometer') + 10000,
            max(time_stamp) FILTER (sensor = 'barometer'), 10000) AS moments
    FROM punctual
    GROUP BY user_id
), served AS (
    SELECT DISTINCT t.user_id, coalesce(p.time_stamp, first_ms) AS anchor_ms
    FROM (SELECT user_id, first_ms, unnest(moments) AS tick_ms FROM ticks) t
    ASOF LEFT JOIN (FROM punctual WHERE sensor = 'barometer') p
        ON p.user_id = t.user_id AND p.time_stamp < t.tick_ms
), anchors AS (
    SELECT *, lag(anchor_ms, 1, 0) OVER (PARTITION BY user_id ORDER BY anchor_ms) AS previous_ms
    FROM served
)
SELECT user_id, anchor_ms, sensor, time_stamp, event_id, result_code
FROM anchors JOIN punctual USING (user_id)
WHERE time_stamp > previous_ms AND time_stamp <= anchor_ms + 60000
WINDOW candidates AS (PARTITION BY user_id, anchor_ms, sensor)
QUALIFY max(time_stamp) OVER candidates >= anchor_ms
    AND row_number() OVER (candidates ORDER BY abs(time_stamp - anchor_ms), time_stamp) = 1
