SELECT *, (entry -> 'labels')::VARCHAR[] AS labels
FROM (
    SELECT run_id, doc,
           unnest(json_keys(doc, '$.models')) AS model_name,
           unnest(json_extract(doc, '$.models.*')) AS entry
    FROM $whole_manifests
)
