WITH classes AS (
    SELECT sentiment, count(*) AS class_rows,
           ln((count(*) + 1) / (sum(count(*)) OVER () + count(*) OVER ())) AS log_prior
    FROM $usable_reviews
    WHERE split_name = 'train'
    GROUP BY sentiment
),
sums AS (
    SELECT sentiment, slot, sum(feature_value) AS total
    FROM $feature_slots
    WHERE star_rating IS NOT NULL AND split_name = 'train'
    GROUP BY ALL
)
SELECT sentiment, slot, class_rows, log_prior,
       ln((coalesce(total, 0) + 1) / (sum(total) OVER (PARTITION BY sentiment) + 10004))
           AS log_likelihood
FROM (SELECT *, unnest(range(10004))::INT AS slot FROM classes)
LEFT JOIN sums USING (sentiment, slot)
