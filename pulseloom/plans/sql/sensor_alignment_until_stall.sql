-- uses: sensor_alignment
WITH stalls AS (
    SELECT user_id, min(round_no) AS stall_no, min(anchor_ms) AS stall_ms
    FROM alignment_anchors
    WHERE ticks > 1
    GROUP BY ALL
)
SELECT user_id, round_no, sensor, anchor_ms, time_stamp, result_code, false AS stalled
FROM sensor_alignment LEFT JOIN stalls USING (user_id)
WHERE stall_no IS NULL OR round_no <= stall_no
UNION ALL
SELECT user_id, stall_no + 1, sensor, stall_ms, min(time_stamp), arg_min(result_code, time_stamp), true
FROM stalls JOIN predictions_latest USING (user_id)
WHERE time_stamp > stall_ms
GROUP BY ALL
