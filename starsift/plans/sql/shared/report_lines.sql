-- The comma-separated fields of each line after a report's header.
SELECT run_id, file_name, string_split(line, ',') AS fields
FROM (SELECT *, unnest(regexp_split_to_array(csv_text, '\r?\n')[2:]) AS line FROM run_reports)
