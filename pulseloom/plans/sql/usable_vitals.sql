-- The hub's vital signs that have a user, a device, a positive time and a finite value.
SELECT user_id, device_id, lower(event_type) AS event_type, time_stamp, message_id, received_ms,
    CASE lower(event_type) WHEN 'heartrate' THEN rate WHEN 'rrinterval' THEN rr_interval
        WHEN 'skintemperature' THEN temperature END AS measure,
    quality, training_mode
FROM hub_readings
WHERE user_id <> 'NA' AND device_id <> 'NA' AND time_stamp > 0 AND isfinite(measure)
