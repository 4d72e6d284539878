WITH names AS (
    SELECT ['review_length', 'word_count', 'helpfulness_ratio', 'is_verified'] AS features
),
review_side AS (
    SELECT feature, avg(x) AS review_mean, stddev_pop(x) AS review_stddev
    FROM (
        SELECT unnest(features) AS feature,
               unnest([review_length, word_count, greatest(helpfulness_ratio, 0), is_verified]) AS x
        FROM $usable_reviews, names
    )
    GROUP BY feature
),
request_side AS (
    SELECT unnest((SELECT features FROM names)) AS feature,
           unnest([avg(length(review_text)),
                   avg(len(regexp_extract_all(review_text, '[^\t-\r\x{85}\pZ]+'))),
                   avg(0.5),
                   avg(1)]) AS request_mean
    FROM (SELECT DISTINCT request_id, review_text FROM scoring_requests WHERE review_text <> '')
)
SELECT feature, review_mean, review_stddev, request_mean,
       (request_mean - review_mean) / nullif(review_stddev, 0) AS mean_shift
FROM request_side LEFT JOIN review_side USING (feature)
