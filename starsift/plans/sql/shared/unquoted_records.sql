WITH records AS (
    SELECT file_id, line_no, string_split(line_text, chr(9)) AS fields
    FROM review_lines
    WHERE line_no <> 1
)
SELECT * FROM $typed_records
