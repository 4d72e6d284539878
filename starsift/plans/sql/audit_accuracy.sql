SELECT run_id, model_name, count(*) FILTER (is_correct) AS correct_rows, count(*) AS total_rows,
       100 * correct_rows / total_rows AS accuracy_pct
FROM $prediction_audit
GROUP BY run_id, model_name
