SELECT row_number() OVER (ORDER BY hora_da_partida DESC, flight)::INTEGER AS place, flight.*
FROM yearly_rows
WHERE is_clean AND file_year = 2019 AND table_name = 'flights_narrow'
    AND data_do_voo > DATE '2019-12-30' AND hora_da_partida > '23:00'
QUALIFY place <= 10
