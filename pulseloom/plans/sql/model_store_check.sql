-- uses: sound_bayes_rows
WITH trees AS (
    SELECT n.user_id, bool_or(n.node_no = 1) AND bool_and((
        (n.node_no = 1 OR n.node_no > 1 AND p.slot IS NOT NULL)
        AND CASE WHEN n.slot IS NULL THEN n.class_code BETWEEN 0 AND 3
            ELSE n.slot BETWEEN 0 AND 6 AND isfinite(n.threshold) AND l.node_no < r.node_no END
    ) IS TRUE) AS whole
    FROM forest_nodes n
    LEFT JOIN forest_nodes p
        ON p.user_id = n.user_id AND p.tree_no = n.tree_no AND p.node_no = n.node_no // 2
    LEFT JOIN forest_nodes l
        ON l.user_id = n.user_id AND l.tree_no = n.tree_no AND l.node_no = 2 * n.node_no
    LEFT JOIN forest_nodes r
        ON r.user_id = n.user_id AND r.tree_no = n.tree_no AND r.node_no = 2 * n.node_no + 1
    GROUP BY n.user_id, n.tree_no
), components AS (
    SELECT user_id, 'randomforest' AS kind, whole FROM trees
    UNION ALL
    SELECT user_id, 'naivebayes', s.log_prior IS NOT NULL
    FROM bayes_models LEFT JOIN sound_bayes_rows s USING (user_id, activity)
)
SELECT user_id, kind, count(*) AS components, count(*) FILTER (NOT whole) AS damaged,
    bool_and(whole) AS sound
FROM components
GROUP BY ALL
