-- uses: bayes_training_rows
WITH versions AS (
    SELECT DISTINCT user_id, time_stamp // 86400000 * 86400000 AS day_ms FROM bayes_training_rows
), classes AS (
    SELECT user_id, day_ms, activity, count(*) AS n, list(features) AS seen
    FROM versions JOIN bayes_training_rows USING (user_id)
    WHERE time_stamp < day_ms + 86400000
    GROUP BY ALL
)
SELECT user_id, day_ms, activity, n AS training_rows,
    ln((n + 1) / sum(n + 1) OVER (PARTITION BY user_id, day_ms)) AS log_prior,
    [ln((list_sum([f[p] FOR f IN seen]) + 1) / (3 * n + 12)) FOR p IN range(1, 13)] AS log_theta,
    day_ms = max(day_ms) OVER (PARTITION BY user_id) AS is_current
FROM classes
