-- The answers that alignment and fusion start from. All of them form one batch.
-- uses: archived_answers
SELECT *, 0 AS batch_ms
FROM archived_answers
WHERE user_id IS NOT NULL AND processor_name IS NOT NULL AND time_stamp > 0
    AND (result_text IS NULL OR result_code IS NOT NULL)
