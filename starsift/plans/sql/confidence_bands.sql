SELECT prediction_id, run_id, model_name, confidence,
       CASE WHEN confidence >= 0.75 THEN '75-100' WHEN confidence >= 0.5 THEN '50-75' ELSE '0-50'
       END AS band,
       100 * (confidence - 0.5) AS margin_pct,
       confidence >= 0.9 AS reaches_90
FROM $confidences
