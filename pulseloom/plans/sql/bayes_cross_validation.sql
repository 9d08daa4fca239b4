-- uses: bayes_training_rows
WITH folded AS (
    SELECT *, time_stamp // 20000 % 5 AS fold, unnest([0.1, 1, 10]::DOUBLE[]) AS alpha
    FROM bayes_training_rows
), classes AS (
    SELECT user_id, alpha, other AS fold, activity AS class, count(*) AS n, list(features) AS seen
    FROM (SELECT *, unnest(range(5)) AS other FROM folded)
    WHERE other <> fold
    GROUP BY user_id, alpha, other, activity
), models AS (
    SELECT user_id, alpha, fold, class,
        ln((n + alpha) / sum(n + alpha) OVER (PARTITION BY user_id, alpha, fold)) AS log_prior,
        [ln((list_sum([f[p] FOR f IN seen]) + alpha) / (3 * n + 12 * alpha))
            FOR p IN range(1, 13)] AS log_theta
    FROM classes
), tested AS (
    SELECT user_id, alpha, class = activity AS hit
    FROM folded JOIN models USING (user_id, alpha, fold)
    QUALIFY row_number() OVER (PARTITION BY user_id, alpha, time_stamp ORDER BY
        round(log_prior + list_dot_product(log_theta, features::DOUBLE[]), 9) DESC, class) = 1
)
SELECT user_id, alpha, count(*) AS tested, count(*) FILTER (hit) AS correct,
    correct / count(*) AS accuracy,
    row_number() OVER (PARTITION BY user_id ORDER BY correct DESC, alpha) = 1 AS best
FROM tested
GROUP BY user_id, alpha
