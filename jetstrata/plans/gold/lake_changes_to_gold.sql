WITH files AS (SELECT source_file FROM years UNION ALL SELECT '20.csv'),
resent AS (
    SELECT file_name, flight FROM judged_rows
    WHERE table_name = 'resent_lines' AND is_clean AND file_name IN (FROM files)
),
loaded AS (
    SELECT flight.* FROM judged_rows
    WHERE is_clean AND source_file IN (FROM files EXCEPT SELECT file_name FROM resent)
    UNION ALL SELECT flight.* FROM resent
),
corrected AS (
    FROM loaded ANTI JOIN latest_messages USING (
        data_do_voo, codigo_operadora_do_voo, numero_de_voo_da_operadora, aeroporto_origem,
        aeroporto_destino
    )
    UNION ALL SELECT flight.* FROM latest_messages
)
SELECT year(data_do_voo)::INTEGER AS ano, month(data_do_voo)::INTEGER AS mes,
    codigo_operadora_do_voo, nome_operadora, count(*) AS flights,
    count(*) FILTER (atraso_na_partida >= 15) AS late_flights, late_flights / flights AS late_share,
    avg(atraso_na_partida) AS mean_delay, max(atraso_na_partida) AS max_delay
FROM corrected LEFT JOIN carrier_names USING (codigo_operadora_do_voo)
GROUP BY ano, mes, codigo_operadora_do_voo, nome_operadora
