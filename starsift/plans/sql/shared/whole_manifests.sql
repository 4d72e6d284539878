SELECT run_id, doc
FROM (
    SELECT run_id, CASE WHEN json_valid(manifest_json) THEN manifest_json END::JSON AS doc
    FROM run_manifests
)
WHERE json_type(doc) = 'OBJECT'
