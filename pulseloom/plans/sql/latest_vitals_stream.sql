-- uses: usable_vitals
SELECT user_id, event_type, device_id, time_stamp, received_ms, measure
FROM usable_vitals
WHERE time_stamp - received_ms <= 600000
QUALIFY row_number() OVER (PARTITION BY user_id, event_type
    ORDER BY time_stamp DESC, received_ms DESC, message_id DESC) = 1
