-- Every review with a row number, its sentiment, its numeric features and its two draws.
SELECT *,
       row_number() OVER (ORDER BY reviews) AS row_no,
       CASE WHEN star_rating >= 4 THEN 'positive'
            WHEN star_rating <= 2 THEN 'negative'
            ELSE 'neutral' END AS sentiment,
       coalesce(length(review_body), 0)::INT AS review_length,
       len(string_split(review_body, ' '))::INT AS word_count,
       coalesce(len(regexp_extract_all(review_body, '[^\t-\r\x{85}\pZ]+')), 0)::INT
           AS nonblank_word_count,
       CASE WHEN total_votes > 0 THEN helpful_votes / total_votes ELSE 0 END AS helpfulness_ratio,
       CASE WHEN verified_purchase = 'Y' THEN 1 ELSE 0 END::DOUBLE AS is_verified,
       ('0x' || md5(concat('sample:42:', review_id))[:8])::BIGINT < 0.3 * 4294967296 AS is_sampled,
       CASE WHEN ('0x' || md5(concat('split:42:', review_id))[:8])::BIGINT < 0.8 * 4294967296
            THEN 'train' ELSE 'test' END AS split_name
FROM reviews
