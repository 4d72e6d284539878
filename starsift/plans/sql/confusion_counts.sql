SELECT run_id, label, prediction, count(*) AS row_count
FROM saved_predictions
WHERE model_name = 'logistic_regression'
GROUP BY ALL
