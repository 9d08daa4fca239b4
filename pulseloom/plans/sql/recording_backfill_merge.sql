-- uses: vitals_dedupe_stream, recorded_posts as flat_requests, flat_checks
SELECT user_id, device_id, event_type, time_stamp, measure, 'hub' AS origin FROM vitals_dedupe_stream
UNION ALL
SELECT user_id, device_id, event_type, time_stamp,
    last(coalesce(rate, rr_interval, temperature) ORDER BY file_path, line_no), 'recording'
FROM flat_checks ANTI JOIN vitals_dedupe_stream USING (user_id, device_id, event_type, time_stamp)
WHERE reason IS NULL
GROUP BY ALL
