SELECT row_no, review_id, star_rating, split_name, bucket, count(*)::INT AS term_count
FROM $hashed_tokens
GROUP BY ALL
