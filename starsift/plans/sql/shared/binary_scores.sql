SELECT run_id, model_name, label, prob_positive AS score
FROM $probabilities
WHERE model_name IN ('logistic_regression', 'random_forest')
  AND label IN (0, 1)
  AND prob_positive IS NOT NULL
