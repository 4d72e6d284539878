SELECT review_id, bucket, term_count, tf_idf
FROM $weighted_buckets
WHERE star_rating IS NOT NULL AND split_name = 'test'
