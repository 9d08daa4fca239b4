-- uses: served_latest as predictions_latest, anchor_slot_lists as slot_lists, forest_predict
SELECT p.user_id, anchor_ms, sensor, event_id, time_stamp, activity, n_tied,
    class_code + 1 AS metric_value
FROM sensor_alignment p JOIN forest_predict f ON f.user_id = p.user_id AND f.window_ms = p.anchor_ms
