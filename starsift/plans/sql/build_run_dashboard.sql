SELECT run_id, training_day,
       (doc ->> 'total_samples')::BIGINT AS total_samples,
       model_count, best_auc,
       (doc ->> '$.models.logistic_regression.auc')::DOUBLE AS logistic_auc,
       coalesce(total_rows, 0) AS sample_rows,
       coalesce(correct_rows, 0) AS sample_correct,
       accuracy_pct AS sample_accuracy_pct,
       confusion_files,
       feature AS top_feature
FROM $whole_manifests
JOIN $run_summary USING (run_id)
JOIN $check_run_artifacts USING (run_id)
LEFT JOIN (SELECT * FROM $audit_accuracy WHERE model_name = 'logistic_regression') USING (run_id)
LEFT JOIN (SELECT * FROM $read_feature_importance WHERE importance_rank = 1) USING (run_id)
