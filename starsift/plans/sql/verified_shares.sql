SELECT verified_purchase,
       count(*) AS review_count,
       round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 1000 AS review_share
FROM reviews
WHERE verified_purchase IS NOT NULL
GROUP BY verified_purchase
