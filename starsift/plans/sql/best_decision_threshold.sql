WITH scores AS MATERIALIZED (SELECT * FROM $binary_scores),
outcomes AS (
    SELECT run_id, model_name, threshold,
           count(*) FILTER (label = 1) AS positives,
           count(*) FILTER (label = 0) AS negatives,
           count(*) FILTER (label = 1 AND score > threshold) AS hits,
           count(*) FILTER (label = 0 AND score > threshold) AS false_alarms,
           (hits / nullif(positives, 0) + 1 - false_alarms / nullif(negatives, 0)) / 2 AS balance
    FROM (SELECT DISTINCT run_id, model_name, unnest([score, 0.5]) AS threshold FROM scores)
    JOIN scores USING (run_id, model_name)
    GROUP BY run_id, model_name, threshold
)
SELECT run_id, model_name, positives, negatives,
       if(balance IS NULL, NULL, threshold) AS best_threshold,
       if(balance IS NULL, NULL, hits) AS true_positives,
       if(balance IS NULL, NULL, false_alarms) AS false_positives,
       balance AS balanced_accuracy,
       max(balance) FILTER (threshold = 0.5) OVER (PARTITION BY run_id, model_name)
           AS default_balanced_accuracy
FROM outcomes
QUALIFY row_number() OVER (
    PARTITION BY run_id, model_name
    ORDER BY hits * negatives - false_alarms * positives DESC, threshold <> 0.5, threshold
) = 1
