SELECT product_id,
       count(*) AS review_count,
       count(star_rating) AS rated_reviews,
       avg(star_rating) AS mean_rating,
       count(*) FILTER (predicted_sentiment = 'positive') AS predicted_positive,
       count(*) FILTER (predicted_sentiment = 'neutral') AS predicted_neutral,
       count(*) FILTER (predicted_sentiment = 'negative') AS predicted_negative,
       count(star_rating) FILTER (predicted_sentiment <> sentiment) AS disagreements
FROM $bayes_predictions
WHERE product_id IS NOT NULL
GROUP BY product_id
