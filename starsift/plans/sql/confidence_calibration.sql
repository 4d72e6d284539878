SELECT run_id, model_name, least(floor(score * 10), 9)::INT AS score_bin,
       count(*) AS scored_rows, avg(score) AS mean_score, avg(label) AS positive_share
FROM $binary_scores
GROUP BY ALL
