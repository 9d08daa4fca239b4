-- uses: scored_moments
SELECT user_id, time_stamp, activity, log_score FROM scored_moments
