SELECT file_id, line_no, line_text FROM review_lines
