-- uses: bayes_training_rows, sound_bayes_rows
WITH marked AS (
    SELECT *, time_stamp // 10000 % 5 = 0 AS held_out FROM bayes_training_rows
), classes AS (
    SELECT user_id, activity, count(*) AS n, list(features) AS seen FROM marked WHERE NOT held_out GROUP BY ALL
), models AS (
    SELECT 'candidate' AS rival, user_id, activity, ln((n + 1) / sum(n + 1) OVER (PARTITION BY user_id)) AS log_prior,
        [ln((list_sum([f[p] FOR f IN seen]) + 1) / (3 * n + 12)) FOR p IN range(1, 13)] AS log_theta
    FROM classes
    UNION ALL SELECT 'stored', user_id, activity, log_prior, log_theta FROM sound_bayes_rows
), verdicts AS (
    SELECT rival, user_id, marked.activity = models.activity AS is_right
    FROM marked JOIN models USING (user_id)
    WHERE held_out
    QUALIFY row_number() OVER (PARTITION BY rival, user_id, time_stamp
        ORDER BY round(log_prior + list_dot_product(features, log_theta), 9) DESC, models.activity) = 1
), rivals AS (
    SELECT rival, user_id, count(*) AS classes,
        (SELECT count(*) FROM verdicts v WHERE (v.rival, v.user_id) = (m.rival, m.user_id) AND is_right) AS correct
    FROM models m GROUP BY rival, user_id
)
SELECT user_id, coalesce(n_training, 0) AS training_rows, coalesce(n_held_out, 0) AS held_out_rows,
    c.correct AS candidate_correct, s.correct AS stored_correct,
    CASE WHEN s.correct IS NULL THEN 'added' WHEN c.correct > s.correct THEN 'replaced' ELSE 'kept' END AS decision,
    if(decision = 'kept', s.classes, c.classes) AS classes
FROM (FROM rivals WHERE rival = 'candidate') c FULL JOIN (FROM rivals WHERE rival = 'stored') s USING (user_id)
LEFT JOIN (
    SELECT user_id, count(*) FILTER (NOT held_out) AS n_training, count(*) FILTER (held_out) AS n_held_out
    FROM marked GROUP BY user_id
) USING (user_id)
