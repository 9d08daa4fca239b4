-- uses: gated_history as answers, scored_moments
SELECT user_id, time_stamp,
    md5(to_json(struct_pack(user_id, time_stamp))::VARCHAR)::UUID::VARCHAR AS event_id,
    'har_predict_aggr' AS processor_name, activity, metric_value
FROM scored_moments
