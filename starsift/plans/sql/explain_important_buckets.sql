WITH listed AS (
    SELECT bucket, count(DISTINCT run_id) AS run_count, avg(importance) AS mean_importance
    FROM $read_feature_importance
    WHERE bucket IS NOT NULL
    GROUP BY bucket
),
contents AS (
    SELECT bucket, sum(uses) AS total, list(token ORDER BY uses DESC, token) AS tokens
    FROM (SELECT bucket, token, count(*) AS uses FROM $hashed_tokens GROUP BY ALL)
    GROUP BY bucket
)
SELECT listed.*, coalesce(total, 0)::BIGINT AS occurrences,
       tokens[1] AS first_token, tokens[2] AS second_token, tokens[3] AS third_token
FROM listed LEFT JOIN contents USING (bucket)
