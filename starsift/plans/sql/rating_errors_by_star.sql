SELECT run_id, label,
       count(*) AS scored_rows,
       avg(prediction - label) AS mean_error,
       avg(abs(prediction - label)) AS mae,
       sqrt(avg((prediction - label) ^ 2)) AS rmse,
       count(*) FILTER (prediction < 1) AS below_scale,
       count(*) FILTER (prediction > 5) AS above_scale
FROM $scored_rows
WHERE model_name = 'rating_prediction'
GROUP BY run_id, label
