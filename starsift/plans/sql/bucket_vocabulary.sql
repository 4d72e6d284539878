SELECT bucket,
       count(*) AS distinct_tokens,
       sum(uses)::BIGINT AS occurrences,
       first(token ORDER BY uses DESC, token) AS top_token,
       max(uses) / sum(uses) AS top_share
FROM (SELECT bucket, token, count(*) AS uses FROM $hashed_tokens GROUP BY ALL)
GROUP BY bucket
