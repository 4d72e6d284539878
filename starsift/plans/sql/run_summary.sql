SELECT run_id,
       try_cast((doc ->> 'training_date')[:10] AS DATE) AS training_day,
       coalesce(upper((doc ->> 'mode')[1]) || lower((doc ->> 'mode')[2:]), 'Unknown') AS run_mode,
       coalesce(doc ->> 'master_url', 'n/a') AS master_url,
       coalesce((doc ->> 'total_samples')::BIGINT, 0) AS total_samples,
       (doc ->> 'raw_samples')::BIGINT AS raw_samples,
       100 * (doc ->> 'sample_fraction')::DOUBLE AS sample_pct,
       coalesce(models, 0)::INT AS model_count,
       best_auc
FROM $whole_manifests
LEFT JOIN (SELECT run_id, count(*) AS models, max(auc) AS best_auc FROM $read_manifest GROUP BY ALL)
    USING (run_id)
