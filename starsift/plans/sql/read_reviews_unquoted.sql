SELECT * EXCLUDE (line_no, fault) FROM $unquoted_records WHERE fault IS NULL
