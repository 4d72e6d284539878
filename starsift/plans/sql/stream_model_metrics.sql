SELECT run_id, model_name,
       coalesce(metrics.scored_rows, 0) AS scored_rows,
       all_rows - coalesce(metrics.scored_rows, 0) AS skipped_rows,
       accuracy, weighted_f1
FROM (SELECT run_id, model_name, count(*) AS all_rows FROM saved_predictions GROUP BY ALL)
LEFT JOIN $classification_metrics AS metrics USING (run_id, model_name)
WHERE model_name <> 'rating_prediction'
