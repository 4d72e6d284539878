SELECT review_id,
       (row_number() OVER (PARTITION BY row_no ORDER BY kept.token_no) - 1)::INT AS token_no,
       token
FROM $kept_tokens AS kept
