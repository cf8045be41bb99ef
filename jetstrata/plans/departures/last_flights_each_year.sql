SELECT ano,
    row_number() OVER (PARTITION BY ano ORDER BY hora_da_partida DESC, flight)::INTEGER AS place,
    flight.*
FROM clean
WHERE mes = 12 AND day(data_do_voo) = 31 AND hora_da_partida > '23:00'
QUALIFY place <= 10
