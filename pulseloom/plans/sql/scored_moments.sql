-- The best class of each encoded moment under its user's model.
-- uses: encoded_moments, sound_bayes_rows
SELECT batch_ms, user_id, time_stamp, activity,
    log_prior + log_theta[1 + accelerometer_index] + log_theta[5 + gyroscope_index]
        + log_theta[9 + barometer_index] AS log_score,
    list_position(['SITTING', 'WALKING', 'WALKING_UP', 'WALKING_DOWN'], activity) AS metric_value
FROM encoded_moments JOIN sound_bayes_rows USING (user_id)
QUALIFY row_number() OVER (PARTITION BY batch_ms, user_id, time_stamp
    ORDER BY round(log_score, 9) DESC, activity) = 1
