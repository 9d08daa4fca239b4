-- uses: usable_vitals
WITH readings AS (
    SELECT DISTINCT user_id, device_id, time_stamp, message_id
    FROM usable_vitals
    WHERE abs(time_stamp - received_ms) <= 600000
), starts AS (
    SELECT user_id, device_id, time_stamp, time_stamp AS start_ms
    FROM readings
    QUALIFY (time_stamp - lag(time_stamp) OVER (PARTITION BY user_id, device_id ORDER BY time_stamp)
        <= 60000) IS NOT TRUE
)
SELECT user_id, device_id, start_ms, max(time_stamp) AS end_ms, count(*) AS messages
FROM readings ASOF JOIN starts USING (user_id, device_id, time_stamp)
GROUP BY ALL
