-- uses: flat_checks
SELECT request_id, collector, received_ms, reason, body FROM flat_checks WHERE reason IS NOT NULL
