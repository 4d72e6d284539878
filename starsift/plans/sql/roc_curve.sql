SELECT run_id, model_name, threshold_pct,
       count(*) FILTER (called AND label = 1) AS true_positives,
       count(*) FILTER (called AND label = 0) AS false_positives,
       count(*) FILTER (NOT called AND label = 0) AS true_negatives,
       count(*) FILTER (NOT called AND label = 1) AS false_negatives,
       true_positives / nullif(true_positives + false_negatives, 0) AS true_positive_rate,
       false_positives / nullif(false_positives + true_negatives, 0) AS false_positive_rate,
       true_positives / nullif(true_positives + false_positives, 0) AS positive_precision
FROM (
    SELECT *, score > threshold_pct / 100 AS called
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM $binary_scores)
)
GROUP BY run_id, model_name, threshold_pct
