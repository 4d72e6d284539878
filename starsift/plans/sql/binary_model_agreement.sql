WITH firsts AS (
    SELECT *, label = prediction AS is_right
    FROM saved_predictions
    WHERE label IN (0, 1) AND prediction IN (0, 1)
    QUALIFY prediction_id = min(prediction_id) OVER (PARTITION BY run_id, model_name, review_id)
)
SELECT run_id,
       count(*) AS paired_reviews,
       count(*) FILTER (l.is_right AND f.is_right) AS both_right,
       count(*) FILTER (l.is_right AND NOT f.is_right) AS only_logistic_right,
       count(*) FILTER (NOT l.is_right AND f.is_right) AS only_forest_right,
       count(*) FILTER (NOT l.is_right AND NOT f.is_right) AS both_wrong,
       avg((l.prediction = f.prediction)::INT) AS agreement
FROM firsts AS l JOIN firsts AS f USING (run_id, review_id)
WHERE l.model_name = 'logistic_regression' AND f.model_name = 'random_forest'
GROUP BY run_id
