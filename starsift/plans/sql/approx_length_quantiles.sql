SELECT product_category, sentiment, quantile_pct, review_count,
       lengths[(review_count * quantile_pct + 99) // 100] AS approx_length
FROM (
    SELECT product_category, sentiment, count(*) AS review_count,
           list(review_length ORDER BY review_length) AS lengths,
           unnest([25, 50, 75, 90, 99]) AS quantile_pct
    FROM $measured_reviews
    GROUP BY product_category, sentiment
)
