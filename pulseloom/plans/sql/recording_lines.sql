-- Every line of every recording, stripped, with its timestamp if it is readable.
WITH split AS (
    SELECT file_path, regexp_split_to_array(regexp_replace(text, '\r?\n$', ''), '\r?\n') AS lines
    FROM (SELECT file_path, regexp_replace(file_text, '^\x{FEFF}', '') AS text FROM recordings)
    WHERE text <> ''
), stripped AS (
    SELECT file_path, generate_subscripts(lines, 1) AS line_no, trim(unnest(lines), 'nul') AS line
    FROM split
)
SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS j,
    CASE WHEN json_type(j, 'timestamp') LIKE '%BIGINT'
        THEN try_cast(j ->> 'timestamp' AS BIGINT) END AS stamp
FROM stripped
