SELECT run_id, model_name,
       sum(actual_rows)::BIGINT AS scored_rows,
       sum(correct_rows) / scored_rows AS accuracy,
       sum(actual_rows * class_precision) / scored_rows AS weighted_precision,
       sum(actual_rows * class_recall) / scored_rows AS weighted_recall,
       sum(actual_rows * class_f1) / scored_rows AS weighted_f1
FROM $per_class_metrics
GROUP BY run_id, model_name
