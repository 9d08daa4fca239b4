-- uses: predictions_latest, class_labels
WITH labelled AS (
    SELECT user_id, sensor, time_stamp, arg_max(label, label_id) AS true_activity,
        result_label AS predicted_activity
    FROM predictions_latest JOIN class_labels USING (user_id)
    WHERE start_ms <= time_stamp AND time_stamp < end_ms
    GROUP BY ALL
)
SELECT sensor, true_activity, predicted_activity, count(*) AS predictions,
    predictions / sum(predictions) OVER (PARTITION BY sensor, true_activity) AS share_of_true,
    predictions / sum(predictions) OVER (PARTITION BY sensor, predicted_activity) AS share_of_predicted
FROM labelled
GROUP BY sensor, true_activity, predicted_activity
