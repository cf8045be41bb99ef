WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
blocks AS (
    SELECT *, line || chr(10) || lead(line) OVER own || chr(10) || lead(line, 2) OVER own AS block
    FROM lines WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
judged AS (
    SELECT *, coalesce(regexp_matches(block, '[^\x20\x09-\x0D]'), false)
        AND row_number() OVER (PARTITION BY block ORDER BY doc_id, place) > 1 AS repeats
    FROM blocks
),
covered AS (
    SELECT *, bool_or(repeats) OVER (own ROWS 2 PRECEDING) AS removed,
        bool_or(repeats) OVER (own ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM judged WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(line) FILTER (documents.text <> '') AS n_lines,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
    coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), documents.text[:0])
        AS text
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id, documents.text
