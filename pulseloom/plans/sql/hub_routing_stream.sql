SELECT lower(event_type) AS target_table, event_id, event_type, user_id, device_id, device_type,
    time_stamp, training_mode,
    CASE WHEN target_table = 'heartrate' THEN rate END AS rate,
    CASE WHEN target_table = 'heartrate' THEN quality END AS quality,
    CASE WHEN target_table = 'rrinterval' THEN rr_interval END AS rr_interval,
    CASE WHEN target_table = 'skintemperature' THEN temperature END AS temperature
FROM hub_readings
WHERE target_table IN ('heartrate', 'rrinterval', 'skintemperature')
