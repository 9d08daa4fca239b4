-- uses: edge_objects
WITH numbered AS (
    SELECT message_id, gateway, received_ms, j,
        row_number() OVER (PARTITION BY gateway ORDER BY received_ms, message_id) - 1 AS n,
        [if(json_exists(j, k), j ->> k, 'NA') FOR k IN ['eventId', 'deviceType', 'deviceid',
            'eventtype', 'timestamp', 'userid', 'trainingMode']] AS texts
    FROM edge_objects
    WHERE sensor = 'heartrate' AND topic IN ('iot_band_heartRate', 'iot_band_rrInterval')
)
SELECT message_id, gateway, n // 10 + 1 AS batch_no, (n % 10 + 1)::INTEGER AS batch_position,
    max(received_ms) OVER batch AS released_ms, texts[1] AS event_id, texts[2] AS device_type,
    texts[3] AS device_id, texts[4] AS event_type, texts[5] AS time_stamp, texts[6] AS user_id,
    texts[7] AS training_mode, j ->> 'rate' AS rate, j ->> 'quality' AS quality,
    'heartrate' AS topic, 'edge' AS iothub_msg_type
FROM numbered
WINDOW batch AS (PARTITION BY gateway, n // 10)
QUALIFY count(*) OVER batch = 10
