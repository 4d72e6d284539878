SELECT bigram,
       count(*) AS occurrences,
       count(DISTINCT row_no) FILTER (sentiment = 'positive') AS positive_reviews,
       count(DISTINCT row_no) FILTER (sentiment = 'neutral') AS neutral_reviews,
       count(DISTINCT row_no) FILTER (sentiment = 'negative') AS negative_reviews
FROM (
    SELECT *, token || ' ' || lead(token) OVER (PARTITION BY row_no ORDER BY token_no) AS bigram
    FROM $review_tokens
    WHERE star_rating IS NOT NULL AND token <> ''
)
WHERE bigram IS NOT NULL
GROUP BY bigram
