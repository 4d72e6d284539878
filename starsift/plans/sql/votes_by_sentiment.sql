SELECT sentiment,
       count(*) AS review_count,
       round_even(100 * sum(helpful_votes) / count(helpful_votes), 0) / 100 AS mean_helpful_votes,
       round_even(100 * sum(total_votes) / count(total_votes), 0) / 100 AS mean_total_votes
FROM $measured_reviews
GROUP BY sentiment
