WITH delivered AS (
    SELECT * EXCLUDE (line_no, fault)
    FROM $unquoted_records
    WHERE fault IS NULL AND review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT * FROM delivered
UNION ALL
SELECT NULL, * FROM reviews ANTI JOIN delivered USING (review_id)
