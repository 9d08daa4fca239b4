-- The gated predictions that have a class and whose user is in the model catalog.
-- uses: predictions_gated, model_catalog
FROM predictions_gated SEMI JOIN model_catalog USING (user_id) WHERE result_code IS NOT NULL
