WITH reviews AS MATERIALIZED (SELECT * FROM $ingest_review_files)
SELECT file_id, review_id, sentiment, review_length, word_count, helpfulness_ratio, is_verified
FROM $usable_reviews
