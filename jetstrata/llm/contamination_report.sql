WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark
    )
),
runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY kind, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM (SELECT kind, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
item_windows AS (FROM runs WHERE kind = 'item' AND (len(run) = 13 OR place = 1)),
stretches AS (
    SELECT id AS doc_id, place AS first_place, run[:size] AS run
    FROM runs, (SELECT DISTINCT len(run) AS size FROM item_windows)
    WHERE kind = 'document'
),
hits AS (
    SELECT doc_id, id::VARCHAR AS item, unnest(range(first_place, first_place + len(run))) AS place
    FROM stretches JOIN item_windows USING (run)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits ON id = doc_id
WHERE kind = 'document'
GROUP BY id
