-- uses: envelope_readings
SELECT collector, received_ms // 60000 * 60000 AS window_ms, device_id, event_type,
    count(*) AS readings, min(time_stamp) AS first_time_stamp, max(time_stamp) AS last_time_stamp
FROM envelope_readings
GROUP BY ALL
