SELECT column_name, column_no,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'date'
       END AS data_type,
       non_null_rows,
       (SELECT count(*) FROM reviews) AS total_rows,
       15 AS total_columns
FROM (SELECT *, row_number() OVER ()::INT AS column_no FROM (DESCRIBE SELECT * FROM reviews))
JOIN (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM reviews)
    ON COLUMNS(*) INTO NAME column_name VALUE non_null_rows
) USING (column_name)
