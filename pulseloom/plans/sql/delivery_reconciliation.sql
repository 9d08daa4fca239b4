WITH outcomes AS (
    SELECT DISTINCT message_id, sender, sent_ms AS at_ms,
        CASE WHEN message_id IN (SELECT message_id FROM hub_readings)
            THEN if(status_code = 204, 'delivered', 'unconfirmed')
            ELSE if(status_code = 204, 'vanished', 'failed') END AS outcome
    FROM delivery_log
    UNION
    SELECT message_id, sender, received_ms, 'unlogged'
    FROM hub_readings
    WHERE message_id NOT IN (SELECT message_id FROM delivery_log)
        AND sender IN (SELECT sender FROM delivery_log)
)
SELECT sender, at_ms // 86400000 * 86400000 AS day_ms, outcome, count(*) AS messages,
    min(at_ms) AS first_ms, max(at_ms) AS last_ms
FROM outcomes
GROUP BY ALL
