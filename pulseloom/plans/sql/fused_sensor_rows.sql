-- uses: fused_moments
SELECT * EXCLUDE (batch_ms) FROM fused_moments
