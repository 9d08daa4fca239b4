SELECT fields[3] AS user_id, fields[2] AS sensor, '/models/' || max(line_text) AS model_path,
    count(DISTINCT line_text) AS files
FROM (SELECT *, string_split(line_text, '_') AS fields FROM model_files)
WHERE layout = 'local' AND len(fields) = 5
GROUP BY ALL
