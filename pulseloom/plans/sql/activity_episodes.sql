-- uses: bayes_predict
WITH marked AS (
    SELECT *, (activity = lag(activity) OVER history
        AND time_stamp - lag(time_stamp) OVER history <= 10000) IS NOT TRUE AS opens
    FROM bayes_predict
    WINDOW history AS (PARTITION BY user_id ORDER BY time_stamp)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY time_stamp) AS episode_no
    FROM marked
), episodes AS (
    SELECT user_id, episode_no, activity, min(time_stamp) AS start_ms, max(time_stamp) AS end_ms,
        count(*) AS moments
    FROM numbered
    GROUP BY ALL
)
SELECT *, CASE WHEN lead(start_ms) OVER history - end_ms <= 10000
    THEN lead(activity) OVER history END AS next_activity
FROM episodes
WINDOW history AS (PARTITION BY user_id ORDER BY episode_no)
