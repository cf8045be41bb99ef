SELECT data_do_voo, codigo_operadora_do_voo, numero_de_voo_da_operadora, aeroporto_origem,
    aeroporto_destino, count(DISTINCT flight) AS versions, count(*) AS reports,
    min(atraso_na_partida) AS min_delay, max(atraso_na_partida) AS max_delay
FROM clean GROUP BY ALL HAVING versions >= 2
