-- uses: model_catalog
SELECT user_id,
    (SELECT count(DISTINCT message_id) FROM sensor_predictions WHERE user_id = u.user_id) AS messages,
    (SELECT count(*) FROM model_catalog WHERE user_id = u.user_id) AS catalog_sensors,
    (SELECT count(*) FROM bayes_models WHERE user_id = u.user_id) AS bayes_classes,
    (SELECT count(DISTINCT tree_no) FROM forest_nodes WHERE user_id = u.user_id) AS forest_trees,
    CASE WHEN NOT EXISTS (FROM sensor_predictions WHERE user_id = u.user_id) THEN 'idle'
        WHEN EXISTS (FROM model_catalog WHERE user_id = u.user_id) THEN 'served'
        ELSE 'skipped' END AS coverage
FROM (
    SELECT user_id FROM sensor_predictions UNION SELECT user_id FROM model_catalog
    UNION SELECT user_id FROM bayes_models UNION SELECT user_id FROM forest_nodes
) u
WHERE user_id IS NOT NULL
