WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS body, count(*) OVER (PARTITION BY source) AS host_docs,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 7)) AS start,
           unnest([array_to_string(words[i + 1:i + 8], ' ') FOR i IN range(len(words) - 7)]) AS passage
    FROM split
),
repeats AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(start, start + 8))))) AS repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1)
    GROUP BY doc_id
),
lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS size,
           regexp_extract_all(regexp_replace(lower(line), '[0-9]', '0', 'g'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS terms
    FROM (SELECT doc_id, source, host_docs, unnest(string_split(body, chr(10))) AS line FROM split)
),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS dup_lines, count(*) FILTER (removed) AS lost_lines,
           sum(size) FILTER (NOT removed) AS kept_words
    FROM (
        SELECT *, len(terms) > 0 AND count(DISTINCT doc_id) OVER (PARTITION BY source, terms)
                      > greatest(4, 0.005 * host_docs) AS removed
        FROM lines WHERE size > 0
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(dup_lines, 0) AS n_dup_lines, coalesce(repeat_words, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND coalesce(kept_words, 0) >= greatest(20, 0.5 * n_words) AS kept,
       coalesce(lost_lines, 0) AS n_removed_lines, coalesce(kept_words, 0)::BIGINT AS n_kept_words
FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
