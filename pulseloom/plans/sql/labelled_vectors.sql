-- Every vector with the label at its last moment, and whether training holds it out.
-- uses: ensemble_vectors, class_labels
SELECT user_id, window_ms, (
        SELECT arg_max(label, label_id) FROM class_labels
        WHERE user_id = v.user_id AND start_ms <= last_time_stamp AND last_time_stamp < end_ms
    ) AS true_activity,
    window_ms % 50000 = 0 AS held_out
FROM ensemble_vectors v
