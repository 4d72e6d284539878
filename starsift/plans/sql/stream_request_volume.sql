SELECT date_trunc('hour', coalesce(submitted_at, received_at)) AS hour_start,
       count(*) AS request_count,
       count(*) FILTER (coalesce(review_text, '') = '') AS empty_requests,
       count(*) FILTER (received_at > submitted_at + INTERVAL 600 SECONDS) AS late_requests,
       coalesce(sum(length(review_text)), 0)::BIGINT AS total_length
FROM (SELECT DISTINCT * FROM scoring_requests)
GROUP BY ALL
