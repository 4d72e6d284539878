SELECT run_id, model_name, auc, auc - lead(auc) OVER best_first AS auc_lead, model_path
FROM $read_manifest
WHERE model_name IN ('logistic_regression', 'random_forest') AND auc IS NOT NULL
WINDOW best_first AS (PARTITION BY run_id ORDER BY auc DESC, model_name DESC)
QUALIFY row_number() OVER best_first = 1
