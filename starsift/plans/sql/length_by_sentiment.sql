SELECT sentiment,
       count(*) AS review_count,
       round_even(10 * sum(review_length) / count(*), 0) / 10 AS mean_length,
       round_even(10 * sum(nonblank_word_count) / count(*), 0) / 10 AS mean_words
FROM $measured_reviews
GROUP BY sentiment
