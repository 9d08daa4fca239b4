-- The feature rows that have a label.
-- uses: bayes_features, class_labels
SELECT user_id, time_stamp, features, arg_max(label, label_id) AS activity
FROM bayes_features JOIN class_labels USING (user_id)
WHERE start_ms <= time_stamp AND time_stamp < end_ms
GROUP BY ALL
