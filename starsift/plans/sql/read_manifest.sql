SELECT run_id, model_name,
       doc ->> 'training_date' AS training_date,
       doc ->> 'mode' AS run_mode,
       (doc ->> 'raw_samples')::BIGINT AS raw_samples,
       (doc ->> 'total_samples')::BIGINT AS total_samples,
       (doc ->> 'sample_fraction')::DOUBLE AS sample_fraction,
       entry ->> 'type' AS model_type,
       entry ->> 'path' AS model_path,
       (entry ->> 'train_time_sec')::DOUBLE AS train_time_sec,
       (entry ->> 'auc')::DOUBLE AS auc,
       (entry ->> 'accuracy')::DOUBLE AS accuracy,
       (entry ->> 'precision')::DOUBLE AS weighted_precision,
       (entry ->> 'recall')::DOUBLE AS weighted_recall,
       (entry ->> 'f1')::DOUBLE AS weighted_f1,
       (entry ->> 'rmse')::DOUBLE AS rmse,
       (entry ->> 'mae')::DOUBLE AS mae,
       (entry ->> 'r2')::DOUBLE AS r2,
       array_to_string(labels, ',') AS class_labels
FROM $model_entries
