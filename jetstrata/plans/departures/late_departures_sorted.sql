SELECT row_number() OVER (ORDER BY hora_da_partida DESC, flight) AS place, flight.*
FROM clean
WHERE data_do_voo > DATE '2009-12-30' AND hora_da_partida > '23:00'
