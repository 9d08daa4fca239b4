-- uses: recording_lines
SELECT file_path, line_no, stamp AS old_time_stamp,
    stamp + 1767225600000 - first(stamp) OVER (PARTITION BY file_path ORDER BY line_no) AS new_time_stamp
FROM recording_lines
WHERE stamp IS NOT NULL
