-- The non-zero slots of every review with text.
WITH bodies AS MATERIALIZED (SELECT * FROM $measured_reviews WHERE review_body <> ''),
slots AS (
    SELECT row_no, bucket AS slot, tf_idf AS feature_value FROM $weighted_buckets
    UNION ALL
    SELECT row_no,
           unnest([10000, 10001, 10002, 10003]),
           unnest([review_length, word_count, greatest(helpfulness_ratio, 0), is_verified])
    FROM bodies
)
SELECT row_no, review_id, star_rating, sentiment, split_name, slot, feature_value
FROM slots JOIN bodies USING (row_no)
WHERE feature_value <> 0
