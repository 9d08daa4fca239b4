-- Walks every vector down every tree of its user.
-- uses: slot_lists
WITH RECURSIVE walk AS (
    SELECT v.window_ms, v.slots, n.* FROM slot_lists v JOIN forest_nodes n USING (user_id)
    WHERE node_no = 1
    UNION ALL
    SELECT w.window_ms, w.slots, n.*
    FROM walk w JOIN forest_nodes n ON n.user_id = w.user_id AND n.tree_no = w.tree_no
        AND n.node_no = 2 * w.node_no + (coalesce(w.slots[w.slot + 1], 4) > w.threshold)::INTEGER
    WHERE w.slot BETWEEN 0 AND 6 AND isfinite(w.threshold)
), tallies AS (
    SELECT user_id, window_ms, class_code, count(*)::INTEGER AS votes
    FROM walk
    WHERE slot IS NULL AND class_code BETWEEN 0 AND 3
    GROUP BY ALL
)
SELECT user_id, window_ms, class_code,
    ['SITTING', 'WALKING', 'WALKING_UP', 'WALKING_DOWN'][class_code + 1] AS activity, votes,
    (sum(votes) OVER (PARTITION BY user_id, window_ms))::INTEGER AS trees,
    (count(*) OVER (PARTITION BY user_id, window_ms, votes))::INTEGER AS n_tied
FROM tallies
QUALIFY row_number() OVER (PARTITION BY user_id, window_ms ORDER BY votes DESC, class_code) = 1
