-- Bucket counts times the inverse document frequency among the rated training reviews.
SELECT *,
       term_count * ln(
           (SELECT count(*) + 1 FROM $usable_reviews WHERE split_name = 'train')
           / (count(star_rating) FILTER (split_name = 'train') OVER (PARTITION BY bucket) + 1)
       ) AS tf_idf
FROM $bucket_counts
