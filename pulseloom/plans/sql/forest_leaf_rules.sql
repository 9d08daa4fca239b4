WITH RECURSIVE walk AS (
    SELECT *, 0 AS depth, [NULL::DOUBLE FOR s IN range(7)] AS lower_bounds,
        [NULL::DOUBLE FOR s IN range(7)] AS upper_bounds
    FROM forest_nodes
    WHERE node_no = 1
    UNION ALL
    SELECT n.*, depth + 1,
        [greatest(lower_bounds[s + 1], if(s = w.slot AND n.node_no % 2 = 1, w.threshold, NULL))
            FOR s IN range(7)],
        [least(upper_bounds[s + 1], if(s = w.slot AND n.node_no % 2 = 0, w.threshold, NULL))
            FOR s IN range(7)]
    FROM walk w JOIN forest_nodes n
        ON n.user_id = w.user_id AND n.tree_no = w.tree_no AND n.node_no // 2 = w.node_no
    WHERE w.slot BETWEEN 0 AND 6 AND isfinite(w.threshold)
)
SELECT user_id, tree_no, node_no, depth, class_code, lower_bounds, upper_bounds
FROM walk
WHERE slot IS NULL
