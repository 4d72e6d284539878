SELECT review_id, sentiment, label, predicted_sentiment, confidence
FROM $bayes_predictions JOIN $class_labels USING (sentiment)
WHERE star_rating IS NOT NULL AND split_name = 'test'
