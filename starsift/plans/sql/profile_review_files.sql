WITH reviews AS MATERIALIZED (SELECT * EXCLUDE (file_id) FROM $read_reviews_unquoted),
measured AS MATERIALIZED (SELECT * FROM $measured_reviews)
SELECT 'shape' AS section, 'rows' AS item, count(*)::DOUBLE AS figure FROM reviews
UNION ALL SELECT 'shape', 'columns', 15
UNION ALL SELECT 'missing', column_name, total_rows - non_null_rows FROM $table_overview
UNION ALL SELECT 'rating', star_rating::VARCHAR, review_count FROM $rating_distribution
UNION ALL SELECT 'length_bin', sentiment || ':' || length_bin, review_count FROM $length_histogram
UNION ALL
SELECT 'verified_share', verified_purchase, review_count / sum(review_count) OVER ()
FROM $verified_shares
UNION ALL
SELECT 'sentiment_share', sentiment, review_count / sum(review_count) OVER ()
FROM $sentiment_shares
UNION ALL SELECT 'mean_length', sentiment, avg(review_length) FROM measured GROUP BY ALL
UNION ALL SELECT 'mean_words', sentiment, avg(nonblank_word_count) FROM measured GROUP BY ALL
UNION ALL SELECT 'mean_helpful_votes', sentiment, avg(helpful_votes) FROM measured GROUP BY ALL
UNION ALL SELECT 'mean_total_votes', sentiment, avg(total_votes) FROM measured GROUP BY ALL
