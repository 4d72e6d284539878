SELECT review_id, star_rating, split_name FROM $usable_reviews
