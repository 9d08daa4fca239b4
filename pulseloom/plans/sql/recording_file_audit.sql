-- uses: recording_lines
WITH readable AS (
    SELECT *, row_number() OVER (PARTITION BY file_path, line ORDER BY line_no) > 1 AS seen,
        stamp < lag(stamp) OVER (PARTITION BY file_path ORDER BY line_no) AS falls
    FROM recording_lines
    WHERE stamp IS NOT NULL
)
SELECT r.file_path,
    (SELECT count(*) FROM recording_lines l WHERE l.file_path = r.file_path) AS line_count,
    count(stamp) AS readable, count(*) FILTER (seen) AS repeated,
    count(*) FILTER (falls) AS out_of_order, arg_min(stamp, line_no) AS first_time_stamp,
    min(stamp) AS min_time_stamp, max(stamp) AS max_time_stamp
FROM recordings r LEFT JOIN readable USING (file_path)
GROUP BY r.file_path
