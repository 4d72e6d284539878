WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, first,
           word || ' ' || lead(word, 1) OVER own || ' ' || lead(word, 2) OVER own
                || ' ' || lead(word, 3) OVER own || ' ' || lead(word, 4) OVER own AS content
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS first FROM texts)
    WINDOW own AS (PARTITION BY doc_id ORDER BY first)
),
repeated_windows AS (
    SELECT doc_id, first
    FROM windows
    QUALIFY count(content) OVER (PARTITION BY doc_id, content) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT first + step) AS covered
    FROM repeated_windows, range(5) AS steps(step)
    GROUP BY doc_id
),
worded_lines AS (
    SELECT doc_id,
           [line FOR line IN string_split(text, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts JOIN worded_lines USING (doc_id) LEFT JOIN repeats USING (doc_id)
