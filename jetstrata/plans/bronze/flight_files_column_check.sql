WITH compared AS (
    SELECT *, first_value(file_name) OVER by_name AS baseline_file,
        first_value(names) OVER by_name AS expected
    FROM headers
    WINDOW by_name AS (ORDER BY if(file_name = '20.csv', '2020.csv', file_name), file_name)
)
SELECT file_name, baseline_file, len(names)::INTEGER AS column_count,
    list_has_all(names, expected) AND list_has_all(expected, names) AS matches,
    coalesce(list_aggregate(
        list_sort(list_distinct([name FOR name IN expected IF name NOT IN names])), 'string_agg'
    ), '') AS missing_columns,
    coalesce(list_aggregate(
        list_sort(list_distinct([name FOR name IN names IF name NOT IN expected])), 'string_agg'
    ), '') AS extra_columns
FROM compared
