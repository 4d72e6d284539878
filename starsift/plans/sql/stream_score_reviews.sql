SELECT product_category,
       date_trunc('month', review_date)::DATE AS review_month,
       predicted_sentiment,
       count(*) AS review_count,
       count(star_rating) AS rated_reviews,
       count(star_rating) FILTER (predicted_sentiment = sentiment) AS matching_reviews
FROM $bayes_predictions
GROUP BY ALL
