-- uses: recording_lines
SELECT regexp_replace(file_path, '/?[^/]*$', '') AS folder,
    row_number() OVER (PARTITION BY folder ORDER BY split_part(name, '_', 1), name, line_no) AS replay_no,
    file_path, line_no, stamp AS recorded_time_stamp, 1767225600000 AS time_stamp
FROM (SELECT *, split_part(file_path, '/', -1) AS name FROM recording_lines)
WHERE stamp IS NOT NULL
