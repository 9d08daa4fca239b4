-- uses: served_latest as predictions_latest, sensor_alignment
WITH scored AS (
    SELECT *, 3 * count(*) FILTER (result_code = 0) OVER anchor AS sitting,
        3 * count(*) FILTER (result_code = 1) OVER anchor AS walking
    FROM sensor_alignment
    WINDOW anchor AS (PARTITION BY user_id, anchor_ms)
)
SELECT user_id, anchor_ms, sensor, event_id, time_stamp,
    if(walking > sitting, 'WALKING', 'SITTING') AS activity,
    CASE WHEN walking <> sitting THEN 1 WHEN walking = 0 THEN 4 ELSE 2 END AS n_tied,
    if(walking > sitting, 2, 1) AS metric_value
FROM scored
