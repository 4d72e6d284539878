SELECT *, CASE prediction WHEN 0 THEN prob_negative WHEN 1 THEN prob_positive END AS confidence
FROM $probabilities
WHERE model_name IN ('logistic_regression', 'random_forest') AND confidence IS NOT NULL
