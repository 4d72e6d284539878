WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
),
-- Five hexadecimal digits make four digits of base 32.
grouped AS (
    SELECT *, [('0x' || substr(digest, 5 * i + 1, 5))::BIGINT FOR i IN range(8)] AS numbers
    FROM payloads
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[((numbers[i // 4 + 1] >> (15 - 5 * (i % 4))) & 31) + 1]
           FOR i IN range(32)
       ], '') AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM grouped
