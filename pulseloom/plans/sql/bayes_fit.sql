-- uses: bayes_refresh
SELECT * EXCLUDE (day_ms, is_current) FROM bayes_refresh WHERE is_current
