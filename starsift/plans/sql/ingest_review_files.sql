WITH syntax AS (SELECT '(?:"(?:[^"]|"")*"(?:[^"\t\n][^\t\n]*)?|[^"\t\n][^\t\n]*|)' AS field),
files AS (
    SELECT file_id, string_agg(line_text || chr(10), '' ORDER BY line_no) AS content
    FROM review_lines
    WHERE line_no <> 1
    GROUP BY file_id
),
-- The second alternative takes a record that never closes, and leaves the group empty.
texts AS (
    SELECT file_id, field,
           unnest(regexp_extract_all(content, format('(?s)({0}(?:\t{0})*\n)|.+', field), 1)) AS text
    FROM files, syntax
),
raw_fields AS (
    SELECT file_id,
           [{'raw': raw,
             'inside': replace(regexp_extract(raw, '^"((?:[^"]|"")*)"', 1), '""', '"'),
             'rest': regexp_replace(raw, '^"(?:[^"]|"")*"', '')}
            FOR raw IN regexp_extract_all(text, '(' || field || ')[\t\n]', 1)] AS parts
    FROM texts
    WHERE text <> ''
),
records AS (
    SELECT file_id,
           [CASE WHEN p.raw NOT LIKE '"%' THEN p.raw
                 WHEN p.rest = '' THEN p.inside
                 ELSE '"' || p.inside || '"' || p.rest END FOR p IN parts] AS fields
    FROM raw_fields
)
SELECT * EXCLUDE (fault) FROM $typed_records WHERE fault IS NULL
