SELECT run_id, model_name, metric,
       array_to_string(
           [upper(word[1]) || lower(word[2:])
            FOR word IN regexp_split_to_array(model_name, '[_ ]')],
           ' '
       ) AS model_title,
       (entry ->> metric)::DOUBLE AS metric_value
FROM (
    SELECT *,
           unnest(CASE WHEN (entry ->> 'auc') IS NOT NULL THEN ['auc', 'accuracy', 'f1']
                       WHEN model_name = 'naive_bayes' THEN ['accuracy', 'f1', 'precision']
                       WHEN model_name = 'rating_prediction' THEN ['rmse', 'mae', 'r2']
                  END) AS metric
    FROM $model_entries
)
WHERE metric_value IS NOT NULL
