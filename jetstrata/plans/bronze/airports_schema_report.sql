WITH cells AS (
    SELECT unnest(range(12)) AS place, unnest(list_resize(fields, 12)) AS text FROM airport_records
)
SELECT '_c' || place AS column_name,
    coalesce(['int', 'bigint', 'double', 'string'][max(CASE
        WHEN regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS INTEGER) NOT NULL THEN 1
        WHEN regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS BIGINT) NOT NULL THEN 2
        WHEN regexp_full_match(text, '[-+.eE0-9]+') AND isfinite(TRY_CAST(text AS DOUBLE)) THEN 3
        WHEN text IS NOT NULL THEN 4
    END)], 'string') AS data_type,
    count(text) AS value_count,
    (SELECT count(*) FROM airport_records) - count(text) AS null_count
FROM range(12) AS places (place) LEFT JOIN cells USING (place)
GROUP BY place
