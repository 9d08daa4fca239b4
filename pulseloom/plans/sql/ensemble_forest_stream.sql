-- uses: served_answers as answers, sensor_alignment_stream as sensor_alignment, ensemble_forest_job
FROM ensemble_forest_job
