-- uses: ensemble_voting_job, ensemble_forest_job, ensemble_bayes_job
SELECT algorithm, activity, count(*) AS messages, count(DISTINCT user_id) AS users,
    min(time_stamp) AS first_time_stamp, max(time_stamp) AS last_time_stamp
FROM (
    SELECT 'voting' AS algorithm, activity, user_id, time_stamp FROM ensemble_voting_job
    UNION ALL SELECT 'randomforest', activity, user_id, time_stamp FROM ensemble_forest_job
    UNION ALL SELECT 'naivebayes', activity, user_id, time_stamp FROM ensemble_bayes_job
)
GROUP BY ALL
