-- The model rows that can be used for scoring.
FROM bayes_models
WHERE activity IN ('SITTING', 'WALKING', 'WALKING_UP', 'WALKING_DOWN') AND isfinite(log_prior)
    AND len(log_theta) = 12 AND len([w FOR w IN log_theta IF isfinite(w)]) = 12
