-- uses: flat_timer_walk
SELECT request_id, collector, device_id, event_type, flush_no, flushed_ms,
    flushed_ms - received_ms AS waited_ms
FROM flat_timer_walk
WHERE reason IS NULL AND flushed_ms IS NOT NULL
