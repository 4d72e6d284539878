SELECT run_id, model_name,
       CASE WHEN model_name IN ('logistic_regression', 'random_forest') THEN 'binary_classification'
            WHEN model_name = 'rating_prediction' THEN 'regression'
            ELSE 'multi_class_classification' END AS model_type,
       test_rows, auc, accuracy, weighted_precision, weighted_recall, weighted_f1, rmse, mae, r2
FROM (SELECT run_id, model_name, count(*) AS test_rows FROM saved_predictions GROUP BY ALL)
LEFT JOIN $roc_auc USING (run_id, model_name)
LEFT JOIN $classification_metrics USING (run_id, model_name)
LEFT JOIN (SELECT *, 'rating_prediction' AS model_name FROM $regression_metrics)
    USING (run_id, model_name)
