SELECT *, rows_read - rows_written AS rows_dropped
FROM (
    SELECT 'airports', (SELECT count(*) FROM airports_raw), count(*) FROM airports
    UNION ALL
    SELECT 'carriers', (SELECT count(*) FROM carriers_raw), count(*) FROM carriers
    UNION ALL
    SELECT 'df_' || file_year || '_final', count(is_clean), count(*) FILTER (is_clean)
    FROM years LEFT JOIN yearly_rows USING (file_year) GROUP BY file_year
    UNION ALL
    SELECT 'flights', count(*), count(*) FROM clean
) AS datasets (dataset, rows_read, rows_written)
