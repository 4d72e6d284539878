SELECT run_id, model_name,
       row_number() OVER (
           PARTITION BY run_id, model_name ORDER BY confidence DESC, prediction_id
       )::INT AS error_rank,
       prediction_id, review_body, label, prediction, confidence
FROM $confidences
WHERE label IN (0, 1) AND label <> prediction
QUALIFY error_rank <= 10
