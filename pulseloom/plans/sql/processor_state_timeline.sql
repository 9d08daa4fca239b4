-- uses: control_commands
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY processor_name ORDER BY received_ms, message_id) AS n
    FROM control_commands
    WHERE verdict = 'command'
), walk AS (
    SELECT DISTINCT processor_name, 0::BIGINT AS n, '' AS state_before, 'STARTED' AS state_after
    FROM numbered
    UNION ALL
    SELECT c.processor_name, c.n, state_after,
        CASE (state_after, control_msg)
            WHEN ('STARTED', 'pause_processor') THEN 'PAUSED'
            WHEN ('PAUSED', 'start_processor') THEN 'STARTED'
            WHEN ('PAUSED', 'stop_processor') THEN 'STOPPED'
            ELSE state_after END
    FROM walk w JOIN numbered c ON c.processor_name = w.processor_name AND c.n = w.n + 1
)
SELECT message_id, processor_name, received_ms, control_msg, state_before, state_after,
    CASE WHEN control_msg = 'get_processor_status' THEN 'answered'
        WHEN state_before = state_after THEN 'refused' ELSE 'applied' END AS outcome
FROM numbered JOIN walk USING (processor_name, n)
