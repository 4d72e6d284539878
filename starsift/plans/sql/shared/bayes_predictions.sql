-- Every review with text, with the three-class model's answer.
WITH scores AS (
    SELECT row_no, model.sentiment, label,
           log_prior + sum(feature_value * log_likelihood) AS score
    FROM $feature_slots
    JOIN $naive_bayes_parameters AS model USING (slot)
    JOIN $class_labels AS labels ON labels.sentiment = model.sentiment
    GROUP BY row_no, model.sentiment, label, log_prior
),
answers AS (
    SELECT row_no,
           first(sentiment ORDER BY score DESC, label) AS predicted_sentiment,
           1 / sum(exp(score - best)) AS confidence
    FROM (SELECT *, max(score) OVER (PARTITION BY row_no) AS best FROM scores)
    GROUP BY row_no
)
SELECT * FROM $measured_reviews JOIN answers USING (row_no)
