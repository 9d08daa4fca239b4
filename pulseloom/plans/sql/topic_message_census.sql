-- uses: control_commands, prediction_parse
SELECT topic, received_ms // 3600000 * 3600000 AS hour_ms,
    CASE WHEN payload IS NULL OR payload = '' THEN 'empty'
        WHEN message_id IN (SELECT message_id FROM control_commands) THEN 'control'
        WHEN message_id IN (SELECT message_id FROM prediction_parse) THEN 'prediction'
        ELSE 'invalid' END AS kind,
    count(*) AS messages
FROM ensemble_messages
WHERE topic IN ('har_accelerometer', 'har_gyroscope', 'har_barometer', 'control')
GROUP BY 1, 2, 3
