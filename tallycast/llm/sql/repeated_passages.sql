WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
),
windows AS (
    SELECT doc_id, place, word,
        CASE WHEN place + 34 <= n_words THEN string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
        ) END AS passage
    FROM placed
),
repeated AS (
    SELECT passage FROM windows WHERE passage IS NOT NULL GROUP BY passage HAVING count(*) > 1
),
judged AS (
    SELECT doc_id, place, word,
        bool_or(repeated.passage IS NOT NULL) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW
        ) AS removed
    FROM windows LEFT JOIN repeated ON windows.passage = repeated.passage
)
SELECT doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
