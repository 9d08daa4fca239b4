-- uses: served_answers as answers, sensor_alignment_stream as sensor_alignment, ensemble_voting_job
FROM ensemble_voting_job
