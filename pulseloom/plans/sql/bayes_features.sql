-- uses: encoded_moments
SELECT * EXCLUDE (batch_ms) FROM encoded_moments
