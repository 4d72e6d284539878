SELECT review_id, bucket, term_count FROM $bucket_counts
