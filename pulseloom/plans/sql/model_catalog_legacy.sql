WITH lines AS (
    SELECT regexp_extract_all(line_text, '[^ ]+') AS fields, fields[8] AS path,
        string_split(split_part(path, '/', -1), '_') AS pieces
    FROM model_files
    WHERE layout = 'legacy'
)
SELECT replace(replace(replace(pieces[2], '.mdl', ''), '.MDL', ''), '.Mdl', '') AS user_id,
    pieces[1] AS sensor, max(path) AS model_path, count(DISTINCT path) AS files
FROM lines
WHERE len(fields) = 8 AND len(pieces) > 1
GROUP BY ALL
