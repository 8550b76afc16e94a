WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts
), phrases AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 20 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, word,
        is_whole AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS is_repeat
    FROM phrases
), covered AS (
    SELECT doc_id, place, word,
        bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (WHERE is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT is_removed), ''))
        AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
