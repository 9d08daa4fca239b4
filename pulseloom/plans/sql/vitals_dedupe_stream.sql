-- uses: usable_vitals
FROM usable_vitals
QUALIFY row_number() OVER (PARTITION BY user_id, device_id, event_type, time_stamp
    ORDER BY received_ms DESC, message_id DESC) = 1
