SELECT ano, mes, count(*) FILTER (source_file <> '20.csv') AS rows_before,
    count(*) FILTER (source_file = '20.csv') AS rows_added, count(*) AS rows_after,
    sum(atraso_na_partida)::BIGINT AS total_delay
FROM judged_rows
WHERE is_clean AND (source_file = '20.csv' OR source_file IN (SELECT source_file FROM years))
GROUP BY ano, mes
