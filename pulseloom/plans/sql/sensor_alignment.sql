-- uses: alignment_anchors
WITH anchors AS (
    SELECT *, lag(anchor_ms, 1, 0) OVER (PARTITION BY user_id ORDER BY anchor_ms) AS previous_ms
    FROM alignment_anchors
)
SELECT user_id, anchor_ms, sensor, round_no, time_stamp, event_id, result_code
FROM anchors JOIN predictions_latest USING (user_id)
WHERE time_stamp > previous_ms
WINDOW candidates AS (PARTITION BY user_id, anchor_ms, sensor)
QUALIFY max(time_stamp) OVER candidates >= anchor_ms
    AND row_number() OVER (candidates ORDER BY abs(time_stamp - anchor_ms), time_stamp) = 1
