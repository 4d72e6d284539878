WITH bins AS (
    SELECT (range * 60 // 2000)::INT AS length_bin,
           min(range)::INT AS min_length,
           max(range)::INT AS max_length
    FROM range(2000)
    GROUP BY ALL
)
SELECT sentiment, bins.*, count(*) AS review_count
FROM $measured_reviews JOIN bins ON review_length BETWEEN min_length AND max_length
GROUP BY ALL
