-- uses: envelope_checks
SELECT request_id, event_no, collector, received_ms, device_id, user_id, event_type, time_stamp,
    training_mode, len(json_keys(data))::INTEGER AS data_fields
FROM envelope_checks
WHERE reason IS NULL
