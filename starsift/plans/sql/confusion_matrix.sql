WITH names AS MATERIALIZED (SELECT * FROM $class_names),
kinds (file_name, model_name, classes) AS (
    VALUES ('confusion_matrix.csv', 'logistic_regression', 2),
           ('confusion_matrix_rf.csv', 'random_forest', 2),
           ('confusion_matrix_nb.csv', 'naive_bayes', 3)
),
grid AS (
    SELECT *, (cell // classes)::INT AS actual_class, (cell % classes)::INT AS predicted_class
    FROM (
        SELECT run_id, kinds.*, unnest(range(classes * classes)) AS cell
        FROM run_reports JOIN kinds USING (file_name)
    )
),
counts AS (
    SELECT run_id, file_name,
           try_cast(fields[1] AS DOUBLE) AS actual_class,
           try_cast(fields[2] AS DOUBLE) AS predicted_class,
           sum(try_cast(fields[3] AS BIGINT)) AS total
    FROM $report_lines
    WHERE len(fields) = 3 AND try_cast(fields[3] AS DOUBLE) = abs(try_cast(fields[3] AS BIGINT))
    GROUP BY ALL
),
cells AS (
    SELECT grid.*, coalesce(total, 0)::BIGINT AS cell_count,
           sum(total) OVER (PARTITION BY run_id, file_name, grid.actual_class) AS row_total
    FROM grid LEFT JOIN counts USING (run_id, file_name, actual_class, predicted_class)
)
SELECT c.run_id, c.model_name, actual_class, predicted_class,
       CASE WHEN classes = 2 THEN ['Negative', 'Positive'][actual_class + 1]
            ELSE coalesce(a.class_name, actual_class || '.0') END AS actual_name,
       CASE WHEN classes = 2 THEN ['Negative', 'Positive'][predicted_class + 1]
            ELSE coalesce(p.class_name, predicted_class || '.0') END AS predicted_name,
       cell_count,
       coalesce(100 * cell_count / nullif(row_total, 0), 0) AS row_percent
FROM cells AS c
LEFT JOIN names AS a
    ON a.run_id = c.run_id AND a.model_name = c.model_name AND a.class_no = actual_class
LEFT JOIN names AS p
    ON p.run_id = c.run_id AND p.model_name = c.model_name AND p.class_no = predicted_class
