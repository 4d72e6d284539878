SELECT *,
       100 * sampled_rows / nullif(raw_rows, 0) AS retention_pct,
       100 * binary_train / nullif(binary_rows, 0) AS train_pct,
       100 * binary_test / nullif(binary_rows, 0) AS test_pct
FROM (
    SELECT (SELECT count(*) FROM reviews) AS raw_rows,
           count(*) AS usable_rows,
           count(*) FILTER (is_sampled) AS sampled_rows,
           count(*) FILTER (is_binary) AS binary_rows,
           count(*) FILTER (is_binary AND split_name = 'train') AS binary_train,
           count(*) FILTER (is_binary AND split_name = 'test') AS binary_test,
           count(*) FILTER (is_sampled AND split_name = 'train') AS multiclass_train,
           count(*) FILTER (is_sampled AND split_name = 'test') AS multiclass_test
    FROM (SELECT *, is_sampled AND star_rating <> 3 AS is_binary FROM $usable_reviews)
)
