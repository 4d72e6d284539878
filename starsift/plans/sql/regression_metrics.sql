SELECT run_id,
       count(*) AS scored_rows,
       sqrt(avg((prediction - label) ^ 2)) AS rmse,
       avg(abs(prediction - label)) AS mae,
       CASE WHEN count(DISTINCT label) > 1
            THEN 1 - avg((prediction - label) ^ 2) / var_pop(label) END AS r2
FROM $scored_rows
WHERE model_name = 'rating_prediction'
GROUP BY run_id
