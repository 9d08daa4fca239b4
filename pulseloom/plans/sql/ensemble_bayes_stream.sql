-- uses: predictions_gated as answers, scored_moments
SELECT batch_ms, user_id, time_stamp,
    md5(to_json(struct_pack(batch_ms, user_id, time_stamp))::VARCHAR)::UUID::VARCHAR AS event_id,
    activity, metric_value
FROM scored_moments
