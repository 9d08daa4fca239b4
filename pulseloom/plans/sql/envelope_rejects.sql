-- uses: envelope_checks
SELECT request_id, event_no, collector, reason FROM envelope_checks WHERE reason IS NOT NULL
