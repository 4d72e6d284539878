-- Types the list `fields` of the enclosing query's `records`, and names the first fault.
SELECT * EXCLUDE (f),
       f[1] AS marketplace, f[2] AS customer_id, f[3] AS review_id, f[4] AS product_id,
       f[5] AS product_parent, f[6] AS product_title, f[7] AS product_category,
       try_cast(f[8] AS INT) AS star_rating, try_cast(f[9] AS INT) AS helpful_votes,
       try_cast(f[10] AS INT) AS total_votes, f[11] AS vine, f[12] AS verified_purchase,
       f[13] AS review_headline, f[14] AS review_body, try_cast(f[15] AS DATE) AS review_date,
       CASE WHEN len(f) <> 15 THEN 'field_count'
            WHEN list_bool_or([NOT regexp_full_match(n, '[+-]?\d+') OR try_cast(n AS INT) IS NULL
                               FOR n IN f[8:10] IF n IS NOT NULL]) THEN 'bad_integer'
            WHEN f[15] IS NOT NULL AND (NOT regexp_full_match(f[15], '\d{4}-\d\d-\d\d')
                                        OR f[15] LIKE '0000%'
                                        OR try_cast(f[15] AS DATE) IS NULL) THEN 'bad_date'
       END AS fault
FROM (SELECT * EXCLUDE (fields), [nullif(field, '') FOR field IN fields] AS f FROM records)
