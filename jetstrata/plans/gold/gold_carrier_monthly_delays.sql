SELECT ano, mes, codigo_operadora_do_voo, nome_operadora, count(*) AS flights,
    count(*) FILTER (atraso_na_partida >= 15) AS late_flights, late_flights / flights AS late_share,
    avg(atraso_na_partida) AS mean_delay, max(atraso_na_partida) AS max_delay
FROM clean LEFT JOIN carrier_names USING (codigo_operadora_do_voo)
GROUP BY ano, mes, codigo_operadora_do_voo, nome_operadora
