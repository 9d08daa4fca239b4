-- uses: scored_moments
WITH points AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY time_stamp) + 49) // 50 AS post_no,
        {'name': 'har_prediction', 'timestamp': time_stamp, 'value': metric_value,
            'tags': {'userid': user_id}} AS point
    FROM scored_moments
)
SELECT user_id, post_no, count(*)::INTEGER AS points, count(*) < 50 AS forced,
    min(time_stamp) AS first_time_stamp, max(time_stamp) AS last_time_stamp,
    list(metric_value ORDER BY time_stamp) AS point_values,
    to_json(list(point ORDER BY time_stamp))::VARCHAR AS body
FROM points
GROUP BY ALL
