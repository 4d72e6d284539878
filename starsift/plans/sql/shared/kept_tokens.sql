SELECT * FROM $review_tokens WHERE token NOT IN (SELECT lower(word) FROM stop_words)
