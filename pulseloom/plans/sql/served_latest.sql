-- Of the served answers, the last arrival per user, sensor and moment.
-- uses: served_answers
FROM served_answers
QUALIFY row_number() OVER (PARTITION BY user_id, sensor, time_stamp
    ORDER BY received_ms DESC, message_id DESC) = 1
