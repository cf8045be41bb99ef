WITH own_months AS (
    SELECT file_year, file_year AS ano, unnest(range(1, 13))::INTEGER AS mes FROM years
)
SELECT file_year, ano, mes, count(flight) AS flights,
    count(DISTINCT data_do_voo)::INTEGER AS days_covered,
    if(ano = file_year, day(last_day(make_date(ano, mes, 1))) - days_covered, NULL)::INTEGER
        AS days_missing,
    ano <> file_year AS misfiled
FROM (FROM own_months FULL JOIN clean USING (file_year, ano, mes))
GROUP BY file_year, ano, mes
