WITH movements (data_do_voo, codigo_aeroporto, carrier, delay) AS (
    SELECT data_do_voo, aeroporto_origem, codigo_operadora_do_voo, atraso_na_partida FROM clean
    UNION ALL SELECT data_do_voo, aeroporto_destino, codigo_operadora_do_voo, NULL FROM clean
)
SELECT data_do_voo, codigo_aeroporto, count(delay) AS departures,
    count(*) - count(delay) AS arrivals, count(DISTINCT carrier) AS carriers,
    avg(delay) AS mean_delay
FROM movements GROUP BY ALL
