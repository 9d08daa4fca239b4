-- uses: prediction_parse, processor_state_timeline
SELECT message_id, received_ms, received_ms // 10000 * 10000 AS batch_ms,
    * EXCLUDE (message_id, received_ms)
FROM prediction_parse p
WHERE 'STARTED' = (
    SELECT coalesce(last(state_after ORDER BY t.received_ms, t.message_id), 'STARTED')
    FROM processor_state_timeline t
    WHERE t.processor_name = 'har_predict_aggr' AND t.received_ms // 10000 <= p.received_ms // 10000
)
