SELECT prediction_id, run_id, model_name,
       CASE sentiment WHEN 'positive' THEN 'Positive' WHEN 'negative' THEN 'Negative'
       END AS actual_sentiment,
       CASE prediction WHEN 1 THEN 'Positive' WHEN 0 THEN 'Negative' END AS predicted_sentiment,
       coalesce(actual_sentiment = predicted_sentiment, false) AS is_correct
FROM saved_predictions
WHERE model_name IN ('logistic_regression', 'random_forest')
