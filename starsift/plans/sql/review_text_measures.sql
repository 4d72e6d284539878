SELECT review_id, review_length, word_count, nonblank_word_count,
       coalesce(word_count <> nonblank_word_count, false) AS counts_differ
FROM $measured_reviews
