SELECT run_id,
       CASE WHEN run_id IN (SELECT run_id FROM $whole_manifests) THEN 'ok'
            WHEN run_id IN (SELECT run_id FROM run_manifests) THEN 'unreadable'
            ELSE 'missing' END AS manifest_status,
       run_id IN (SELECT run_id FROM $model_entries WHERE model_name = 'logistic_regression')
           AS can_score,
       (SELECT count(*)::INT
        FROM run_reports
        WHERE run_id = runs.run_id
          AND regexp_full_match(file_name, 'confusion_matrix(_rf|_nb)?\.csv')) AS confusion_files,
       run_id IN (SELECT run_id FROM run_reports WHERE file_name = 'rf_feature_importance.csv')
           AS has_importance,
       (SELECT count(*) FROM saved_predictions WHERE run_id = runs.run_id) AS prediction_rows
FROM (
    SELECT run_id FROM run_manifests
    UNION SELECT run_id FROM run_reports
    UNION SELECT run_id FROM saved_predictions
) AS runs
