SELECT file_id, line_no,
       CASE WHEN line_text = '' THEN 'empty_line' ELSE fault END AS reason,
       len(string_split(line_text, chr(9)))::INT AS field_count,
       line_text
FROM $unquoted_records JOIN review_lines USING (file_id, line_no)
WHERE fault IS NOT NULL
