SELECT product_category, sentiment,
       count(*) AS review_count,
       count(*) / sum(count(*)) OVER (PARTITION BY product_category) AS category_share,
       avg(review_length) AS mean_length,
       avg(word_count) AS mean_word_count,
       avg(helpfulness_ratio) AS mean_helpfulness,
       avg(is_verified) AS verified_share
FROM $usable_reviews
GROUP BY product_category, sentiment
