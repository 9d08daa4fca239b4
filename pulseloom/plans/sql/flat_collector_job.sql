-- uses: flat_checks
SELECT request_id, collector, received_ms, 'collector' AS event_id, event_type, user_id, device_id,
    'band' AS device_type, time_stamp, training_mode, rate, quality, rr_interval, temperature
FROM flat_checks
WHERE reason IS NULL
