WITH names AS MATERIALIZED (SELECT * FROM $class_names),
cells AS (
    SELECT run_id, model_name, label, prediction, count(*) AS row_count,
           model_name IN ('logistic_regression', 'random_forest') AS is_binary
    FROM $scored_rows
    WHERE model_name <> 'rating_prediction'
    GROUP BY ALL
)
SELECT c.run_id, c.model_name, label, prediction,
       CASE WHEN NOT is_binary THEN a.class_name
            WHEN label = 0 THEN 'Negative' WHEN label = 1 THEN 'Positive' END AS actual_name,
       CASE WHEN NOT is_binary THEN p.class_name
            WHEN prediction = 0 THEN 'Negative' WHEN prediction = 1 THEN 'Positive'
       END AS predicted_name,
       row_count
FROM cells AS c
LEFT JOIN names AS a ON a.run_id = c.run_id AND a.model_name = c.model_name AND a.class_no = label
LEFT JOIN names AS p
    ON p.run_id = c.run_id AND p.model_name = c.model_name AND p.class_no = prediction
