-- uses: last_pick_slot_lists as slot_lists, forest_predict
SELECT user_id, picks, activity, votes, trees, n_tied
FROM slot_lists LEFT JOIN forest_predict USING (user_id)
