-- uses: archived_answers
SELECT event_id, user_id, time_stamp, result_label AS activity, received_ms, message_id
FROM archived_answers
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND time_stamp > 0 AND result_label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ms DESC, message_id DESC) = 1
