-- uses: envelope_readings, envelope_typed_payloads
WITH kept AS (
    SELECT device_id, time_stamp, coalesce(total_steps, calories, total_distance) AS reading,
        CASE event_type WHEN 'pedometer' THEN 'total_steps' WHEN 'calorie' THEN 'calories'
            ELSE 'total_distance' END AS counter
    FROM envelope_typed_payloads JOIN envelope_readings USING (request_id, event_no, event_type)
    WHERE reading >= 0
    QUALIFY row_number() OVER (PARTITION BY device_id, counter, time_stamp
        ORDER BY received_ms DESC, request_id DESC, event_no DESC) = 1
), changes AS (
    SELECT *, reading - lag(reading, 1, reading)
        OVER (PARTITION BY device_id, counter ORDER BY time_stamp) AS change
    FROM kept
)
SELECT device_id, counter, time_stamp // 86400000 * 86400000 AS day_ms, count(*) AS readings,
    sum(if(change < 0, reading, change))::BIGINT AS gained, count(*) FILTER (change < 0) AS restarts
FROM changes
GROUP BY ALL
