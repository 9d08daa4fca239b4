SELECT user_id, received_ms // 10000 * 10000 AS batch_ms, count(*) AS predictions,
    list(message_id ORDER BY received_ms, message_id) AS message_ids,
    list(processor_name ORDER BY received_ms, message_id) AS processor_names,
    list(time_stamp ORDER BY received_ms, message_id) AS time_stamps,
    list(result_text ORDER BY received_ms, message_id) AS results
FROM (SELECT DISTINCT * FROM sensor_predictions)
WHERE user_id IS NOT NULL AND processor_name IS NOT NULL AND result_text IS NOT NULL
    AND time_stamp IS NOT NULL
GROUP BY ALL
