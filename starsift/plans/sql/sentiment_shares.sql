SELECT sentiment,
       count(*) AS review_count,
       round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 1000 AS review_share,
       row_number() OVER (ORDER BY count(*) DESC, sentiment)::INT AS share_rank
FROM $measured_reviews
GROUP BY sentiment
