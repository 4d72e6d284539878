WITH counts AS (
    SELECT sentiment, token AS term,
           count(DISTINCT row_no) AS sentiment_reviews,
           sum(count(DISTINCT row_no)) OVER (PARTITION BY token)::BIGINT AS all_reviews
    FROM $kept_tokens
    WHERE star_rating IS NOT NULL AND token <> ''
    GROUP BY sentiment, token
)
SELECT sentiment,
       row_number() OVER (
           PARTITION BY sentiment
           ORDER BY sentiment_reviews / all_reviews DESC, sentiment_reviews DESC, term
       )::INT AS term_rank,
       term, sentiment_reviews, all_reviews, sentiment_reviews / all_reviews AS sentiment_share
FROM counts
WHERE all_reviews >= 20
QUALIFY term_rank <= 50
