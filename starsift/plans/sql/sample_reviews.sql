SELECT review_id, product_category, star_rating, review_body FROM $usable_reviews WHERE is_sampled
