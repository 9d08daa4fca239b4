-- uses: flat_collector_job
SELECT collector, received_ms // 10000 * 10000 AS window_ms, device_id, event_type,
    list(request_id ORDER BY received_ms, request_id) AS request_ids,
    list(time_stamp ORDER BY received_ms, request_id) AS time_stamps,
    list(coalesce(rate, rr_interval, temperature) ORDER BY received_ms, request_id) AS measures
FROM flat_collector_job
GROUP BY ALL
