-- uses: sensor_alignment
WITH scored AS (
    SELECT user_id, weighting, count(*) AS picks,
        [count(*) FILTER (result_code = 0) * weights[1], count(*) FILTER (result_code = 1) * weights[2],
         count(*) FILTER (result_code = 2) * weights[3], count(*) FILTER (result_code = 3) * weights[4]]
            AS scores
    FROM (
        SELECT *, unnest(['standard', 'equal']) AS weighting,
            unnest([[3, 3, 0, 0], [1, 1, 1, 1]]) AS weights
        FROM sensor_alignment
    )
    GROUP BY user_id, weighting, weights
)
SELECT user_id, weighting, picks, scores[1] AS score_sitting, scores[2] AS score_walking,
    scores[3] AS score_up, scores[4] AS score_down,
    ['SITTING', 'WALKING', 'WALKING_UP', 'WALKING_DOWN'][list_position(scores, list_max(scores))]
        AS activity,
    len([s FOR s IN scores IF s = list_max(scores)])::INTEGER AS n_tied
FROM scored
