-- uses: vitals_dedupe_stream
SELECT user_id, event_type, time_stamp // 60000 * 60000 AS minute_ms, count(*) AS readings,
    avg(measure) AS mean_value, min(measure) AS min_value, max(measure) AS max_value,
    last(measure ORDER BY time_stamp, received_ms, message_id) AS latest_value
FROM vitals_dedupe_stream
GROUP BY ALL
