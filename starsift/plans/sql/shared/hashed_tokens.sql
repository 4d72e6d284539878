-- Kept tokens with their bucket: 32-bit MurmurHash3 with seed 42, signed, modulo 10,000.
WITH kept AS MATERIALIZED (SELECT * FROM $kept_tokens),
padded AS (
    SELECT token, strlen(token) AS bytes, hex(encode(token)) || '00000000' AS digits
    FROM (SELECT DISTINCT token FROM kept)
),
blocks AS (
    SELECT token, bytes,
           [('0x' || digits[i + 7:i + 8] || digits[i + 5:i + 6] || digits[i + 3:i + 4]
                  || digits[i + 1:i + 2])::BIGINT::HUGEINT * 3432918353 % 4294967296
            FOR i IN range(0, 2 * bytes + 1, 8)] AS multiplied
    FROM padded
),
mixed AS (
    SELECT token, bytes,
           [((k << 15) | (k >> 17)) * 461845907 % 4294967296 FOR k IN multiplied] AS ks
    FROM blocks
),
folded AS (
    SELECT token,
           xor(xor(list_reduce(
               [42::HUGEINT] || ks[:bytes // 4],
               lambda h, k: (((xor(h, k) << 13) | (xor(h, k) >> 19)) * 5 + 3864292196) % 4294967296
           ), ks[-1]), bytes) AS h
    FROM mixed
),
first_mix AS (SELECT token, xor(h, h >> 16) * 2246822507 % 4294967296 AS h FROM folded),
second_mix AS (SELECT token, xor(h, h >> 13) * 3266489909 % 4294967296 AS h FROM first_mix),
signed AS (SELECT token, xor(h, h >> 16) - (h >> 31) * 4294967296 AS h FROM second_mix)
SELECT kept.*, ((h % 10000 + 10000) % 10000)::INT AS bucket FROM kept JOIN signed USING (token)
