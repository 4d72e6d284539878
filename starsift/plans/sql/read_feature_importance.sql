SELECT run_id, feature, importance,
       row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature)::INT
           AS importance_rank,
       try_cast(regexp_extract(feature, '^tfidf_hash_(\d{1,4})\z', 1) AS INT) AS bucket
FROM (
    SELECT run_id, fields[1] AS feature, max(try_cast(fields[2] AS DOUBLE)) AS importance
    FROM $report_lines
    WHERE file_name = 'rf_feature_importance.csv'
      AND len(fields) = 2
      AND fields[1] <> ''
      AND isfinite(try_cast(fields[2] AS DOUBLE))
    GROUP BY ALL
)
