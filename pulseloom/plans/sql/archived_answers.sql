-- The archive of classifier answers, with each result read as a class.
SELECT *,
    CASE WHEN regexp_full_match(result_text, '[0-3](\.\d+)?') THEN result_text[1]::INTEGER
        ELSE list_position(classes, result_text) - 1 END AS result_code,
    classes[result_code + 1] AS result_label
FROM (SELECT *, ['SITTING', 'WALKING', 'WALKING_UP', 'WALKING_DOWN'] AS classes FROM sensor_predictions)
