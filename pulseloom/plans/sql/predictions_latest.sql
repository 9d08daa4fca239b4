-- uses: answers
SELECT user_id, split_part(processor_name, '_', -1) AS sensor, time_stamp, message_id, event_id,
    result_code, result_label
FROM answers
WHERE result_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, sensor, time_stamp
    ORDER BY received_ms DESC, message_id DESC) = 1
