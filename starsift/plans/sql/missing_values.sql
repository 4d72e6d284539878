SELECT row_number() OVER (ORDER BY non_null_rows, column_name)::INT AS missing_rank,
       column_name,
       total_rows - non_null_rows AS null_rows
FROM $table_overview
QUALIFY missing_rank <= 10
