-- One row per token of every review, stop words included.
SELECT * EXCLUDE (pieces), unnest(pieces) AS token, unnest(range(len(pieces)))::INT AS token_no
FROM (
    SELECT row_no, review_id, star_rating, sentiment, split_name, product_category,
           regexp_split_to_array(lower(regexp_replace(review_body, '[ \t-\r]+\z', '')), '[ \t-\r]')
               AS pieces
    FROM $measured_reviews
    WHERE regexp_matches(review_body, '[^ \t-\r]')
)
