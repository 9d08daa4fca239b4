-- uses: vitals_dedupe_stream
WITH beats AS (
    SELECT *, time_stamp // 300000 * 300000 AS window_ms,
        time_stamp - lag(time_stamp) OVER span <= 2000 AS paired,
        measure - lag(measure) OVER span AS change
    FROM vitals_dedupe_stream
    WHERE event_type = 'rrinterval' AND measure BETWEEN 0.3 AND 2
    WINDOW span AS (PARTITION BY user_id, device_id, time_stamp // 300000 ORDER BY time_stamp)
)
SELECT user_id, device_id, window_ms, count(*) AS beats, avg(measure) AS mean_rr,
    stddev_samp(measure) AS sdnn, count(*) FILTER (paired) AS pairs,
    sqrt(avg(change * change) FILTER (paired)) AS rmssd
FROM beats
GROUP BY ALL
