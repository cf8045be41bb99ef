WITH earlier AS (
    SELECT file_year, ano, mes, flight FROM any_yearly_rows
    WHERE is_clean AND file_year IN (
        SELECT file_year FROM flight_files JOIN any_years ON file_name = source_file
    )
),
offered AS (
    SELECT file_year, ano, mes, flight
    FROM clean_records JOIN any_years ON file_name = any_years.source_file
),
later AS (FROM offered UNION ALL FROM earlier ANTI JOIN offered USING (file_year)),
labelled AS (
    SELECT *, 'before' AS kind FROM earlier
    UNION ALL SELECT *, 'after' FROM later
    UNION ALL SELECT *, 'kept' FROM (FROM earlier INTERSECT ALL FROM later)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT ALL FROM later)
    UNION ALL SELECT *, 'added' FROM (FROM later EXCEPT ALL FROM earlier)
)
SELECT file_year, ano, mes,
    count(*) FILTER (kind = 'before') AS rows_before,
    count(*) FILTER (kind = 'after') AS rows_after,
    count(*) FILTER (kind = 'kept') AS rows_kept,
    count(*) FILTER (kind = 'removed') AS rows_removed,
    count(*) FILTER (kind = 'added') AS rows_added,
    file_year IN (SELECT file_year FROM offered) AS replaced
FROM labelled GROUP BY file_year, ano, mes
