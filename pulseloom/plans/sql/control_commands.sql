SELECT message_id, received_ms,
    CASE WHEN json_type(j, 'control_msg') = 'VARCHAR' THEN j ->> 'control_msg' END AS control_msg,
    CASE WHEN json_type(j, 'processor_name') = 'VARCHAR'
        THEN j ->> 'processor_name' END AS processor_name,
    CASE WHEN json_type(j, 'query_id') = 'VARCHAR' THEN j ->> 'query_id' END AS query_id,
    CASE WHEN processor_name IS NULL OR NOT json_exists(j, 'query_id') THEN 'malformed'
        WHEN control_msg = 'get_processor_status' AND json_exists(j, 'answer') THEN 'reply'
        WHEN control_msg IN ('get_processor_status', 'start_processor', 'pause_processor',
            'stop_processor', 'destroy_processor') THEN 'command'
        ELSE 'unknown' END AS verdict
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM ensemble_messages)
WHERE json_exists(j, 'control_msg')
