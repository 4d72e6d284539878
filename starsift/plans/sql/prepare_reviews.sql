SELECT review_id, review_body, review_headline, star_rating, sentiment, helpful_votes, total_votes,
       verified_purchase, review_length, word_count, helpfulness_ratio, is_verified
FROM $usable_reviews
