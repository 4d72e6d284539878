WITH usable AS MATERIALIZED (SELECT * FROM $usable_reviews)
SELECT 'binary' AS task, review_id, sentiment, (star_rating >= 4)::DOUBLE AS label, split_name
FROM usable
WHERE sentiment <> 'neutral'
UNION ALL
SELECT 'multiclass', review_id, sentiment, label, split_name
FROM usable JOIN $class_labels USING (sentiment)
UNION ALL
SELECT 'rating', review_id, sentiment, star_rating, split_name FROM usable
