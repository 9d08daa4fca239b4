-- uses: bayes_predict
WITH gaps AS (
    SELECT *, time_stamp // 86400000 * 86400000 AS day_ms,
        lead(time_stamp) OVER (PARTITION BY user_id ORDER BY time_stamp) - time_stamp AS gap
    FROM bayes_predict
), days AS (
    SELECT user_id, day_ms, activity, count(*) AS moments,
        coalesce(sum(gap) FILTER (gap <= 10000), 0)::BIGINT AS duration_ms
    FROM gaps
    GROUP BY ALL
)
SELECT *, duration_ms / nullif(sum(duration_ms) OVER (PARTITION BY user_id, day_ms), 0) AS share
FROM days
