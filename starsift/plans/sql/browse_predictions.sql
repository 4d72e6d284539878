SELECT run_id, view_name,
       row_number() OVER (PARTITION BY run_id, view_name ORDER BY prediction_id)::INT AS row_no,
       prediction_id, review_body, actual_sentiment, predicted_sentiment, is_correct
FROM (
    SELECT *, unnest(['all', if(is_correct, 'correct', 'wrong')]) AS view_name
    FROM $prediction_audit
    WHERE model_name = 'logistic_regression'
)
JOIN (SELECT prediction_id, review_body FROM saved_predictions) USING (prediction_id)
QUALIFY row_no <= 10
