-- uses: scored_moments
SELECT unnest(['topic', 'table']) AS sink, user_id, time_stamp,
    md5(to_json(struct_pack(user_id, time_stamp))::VARCHAR)::UUID::VARCHAR AS event_id, activity,
    NULL AS metric_value
FROM scored_moments
UNION ALL
SELECT 'metrics', user_id, time_stamp, NULL, NULL, metric_value FROM scored_moments
