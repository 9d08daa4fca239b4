-- The gated predictions as a single batch.
-- uses: predictions_gated
SELECT * REPLACE (0 AS batch_ms) FROM predictions_gated
