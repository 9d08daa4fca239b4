-- uses: bayes_predict, forest_predict, sensor_alignment, class_labels
WITH verdicts AS (
    SELECT user_id, 'naivebayes' AS algorithm, time_stamp, activity FROM bayes_predict
    UNION ALL
    SELECT user_id, 'randomforest', last_time_stamp, activity
    FROM forest_predict JOIN ensemble_vectors USING (user_id, window_ms)
    UNION ALL
    SELECT user_id, 'voting', anchor_ms,
        if(count(*) FILTER (result_code = 1) > count(*) FILTER (result_code = 0), 'WALKING', 'SITTING')
    FROM sensor_alignment
    GROUP BY user_id, anchor_ms
), judged AS (
    SELECT *, (
        SELECT arg_max(label, label_id) FROM class_labels
        WHERE user_id = v.user_id AND start_ms <= time_stamp AND time_stamp < end_ms
    ) AS label
    FROM verdicts v
)
SELECT user_id, algorithm, count(*) AS verdicts, count(label) AS labelled,
    count(*) FILTER (label = activity) AS correct, correct / labelled AS accuracy
FROM judged
GROUP BY user_id, algorithm
HAVING labelled > 0
