-- uses: usable_vitals
WITH rates AS (
    SELECT DISTINCT user_id, device_id, time_stamp, measure::INTEGER AS rate
    FROM usable_vitals
    WHERE event_type = 'heartrate' AND quality = 1 AND abs(time_stamp - received_ms) <= 600000
)
SELECT user_id, (time_stamp // 10000 - back) * 10000 AS window_ms, count(*) AS readings,
    avg(rate) AS mean_rate, min(rate) AS min_rate, max(rate) AS max_rate
FROM (SELECT *, unnest(range(6)) AS back FROM rates)
GROUP BY ALL
