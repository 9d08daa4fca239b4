-- uses: flat_collector_job
SELECT collector, received_ms // 10000 * 10000 AS window_ms, device_id, event_type, request_id,
    user_id, time_stamp, coalesce(rate, rr_interval, temperature) AS measure,
    count(*) OVER buffer - 1 AS replaced
FROM flat_collector_job
WINDOW buffer AS (PARTITION BY collector, window_ms, device_id, event_type)
QUALIFY row_number() OVER (buffer ORDER BY received_ms DESC, request_id DESC) = 1
