SELECT * FROM $measured_reviews WHERE star_rating IS NOT NULL AND review_body <> ''
