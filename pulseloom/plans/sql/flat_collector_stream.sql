-- uses: flat_collector_job
SELECT request_id, event_type AS target_table, * EXCLUDE (request_id, collector, received_ms)
FROM flat_collector_job
