-- The rank-sum form of the AUC, with tied scores sharing their mean rank.
SELECT run_id, model_name,
       count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (label = 0) AS negatives,
       (sum(mean_rank * label) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM $binary_scores
    WINDOW by_score AS (PARTITION BY run_id, model_name ORDER BY score)
)
GROUP BY run_id, model_name
