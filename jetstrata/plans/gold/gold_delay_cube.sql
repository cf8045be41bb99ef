SELECT grouping(ano, codigo_operadora_do_voo, aeroporto_origem)::INTEGER AS total_level,
    ano, codigo_operadora_do_voo, aeroporto_origem, count(*) AS flights,
    count(*) FILTER (atraso_na_partida >= 15) AS late_flights, avg(atraso_na_partida) AS mean_delay,
    count(DISTINCT aeroporto_destino) AS destinations
FROM clean
GROUP BY CUBE (ano, codigo_operadora_do_voo, aeroporto_origem)
HAVING count(*) > 0
