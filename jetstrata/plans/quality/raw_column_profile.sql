WITH cells AS (
    SELECT 'flights_wide' AS table_name, * FROM flights_wide
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
    UNION ALL
    SELECT 'flights_narrow', * FROM flights_narrow
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
)
SELECT table_name, source_file, column_name, count(*) AS row_count,
    count(*) - count(nullif(text, '')) AS missing_count,
    count(DISTINCT nullif(text, '')) AS distinct_count,
    count(
        TRY_CAST(regexp_extract(text, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER)
    ) AS integer_count,
    coalesce(max(length(text)), 0)::INTEGER AS max_length
FROM cells GROUP BY ALL
