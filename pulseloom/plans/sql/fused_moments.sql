-- The three main classifiers side by side, per batch, user and moment.
-- uses: answers
WITH last_arrivals AS (
    FROM answers
    WHERE processor_name IN
        ('har_randomforest_accelerometer', 'har_randomforest_gyroscope', 'har_randomforest_barometer')
    QUALIFY row_number() OVER (PARTITION BY batch_ms, user_id, processor_name, time_stamp
        ORDER BY received_ms DESC, message_id DESC) = 1
), moments AS (
    SELECT batch_ms, user_id, time_stamp, count(result_label) = 0 AS was_empty,
        max(result_label) FILTER (processor_name LIKE '%accelerometer') AS a,
        max(result_label) FILTER (processor_name LIKE '%gyroscope') AS g,
        max(result_label) FILTER (processor_name LIKE '%barometer') AS b
    FROM last_arrivals
    GROUP BY ALL
)
SELECT batch_ms, user_id, time_stamp,
    if(was_empty, last_value(a IGNORE NULLS) OVER history, a) AS accelerometer,
    if(was_empty, last_value(g IGNORE NULLS) OVER history, g) AS gyroscope,
    if(was_empty, last_value(b IGNORE NULLS) OVER history, b) AS barometer, was_empty
FROM moments
WINDOW history AS (PARTITION BY batch_ms, user_id ORDER BY time_stamp)
