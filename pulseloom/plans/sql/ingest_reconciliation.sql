-- uses: flat_checks, envelope_checks
SELECT intake, collector, received_ms // 3600000 * 3600000 AS hour_ms,
    count(DISTINCT request_id) AS requests, count(*) FILTER (rejected) AS rejected_requests,
    count(reason) - count(*) FILTER (rejected) AS dropped_events,
    count(*) FILTER (reason IS NULL) AS kept_events,
    count(DISTINCT device_id) FILTER (reason IS NULL) AS devices
FROM (
    SELECT 'flat' AS intake, reason IN ('bad_body', 'bad_identity') AS rejected, * FROM flat_checks
    UNION ALL BY NAME
    SELECT 'envelope' AS intake, event_no = 0 AS rejected, * FROM envelope_checks
)
GROUP BY ALL
