SELECT prediction_id, run_id, nullif(review_body, '') AS review_body,
       nullif(sentiment, '') AS sentiment, label, prediction, prob_negative, prob_positive
FROM $probabilities
WHERE model_name = 'logistic_regression'
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY prediction_id) <= 1000
