-- uses: weighted_vote_by_user
SELECT p.*, activity, n_tied
FROM sensor_alignment p JOIN weighted_vote_by_user USING (user_id)
WHERE weighting = 'standard'
