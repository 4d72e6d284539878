WITH quoted AS MATERIALIZED (SELECT file_id, review_id FROM $ingest_review_files),
unquoted AS MATERIALIZED (SELECT file_id, review_id FROM $read_reviews_unquoted),
only_quoted AS (FROM quoted EXCEPT FROM unquoted),
only_unquoted AS (FROM unquoted EXCEPT FROM quoted)
SELECT file_id,
       count(*) FILTER (line_no <> 1) AS data_lines,
       (SELECT count(*) FROM quoted WHERE file_id = l.file_id) AS quoted_records,
       (SELECT count(*) FROM unquoted WHERE file_id = l.file_id) AS unquoted_records,
       (SELECT count(review_id) FROM only_quoted WHERE file_id = l.file_id) AS ids_only_quoted,
       (SELECT count(review_id) FROM only_unquoted WHERE file_id = l.file_id) AS ids_only_unquoted
FROM review_lines AS l
GROUP BY file_id
