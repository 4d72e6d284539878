SELECT run_id, model_name, class_label,
       count(*) FILTER (label = class_label) AS actual_rows,
       count(*) FILTER (prediction = class_label) AS predicted_rows,
       count(*) FILTER (label = prediction) AS correct_rows,
       correct_rows / greatest(predicted_rows, 1) AS class_precision,
       correct_rows / greatest(actual_rows, 1) AS class_recall,
       2 * correct_rows / (actual_rows + predicted_rows) AS class_f1
FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class_label FROM $scored_rows)
WHERE model_name <> 'rating_prediction'
GROUP BY run_id, model_name, class_label
