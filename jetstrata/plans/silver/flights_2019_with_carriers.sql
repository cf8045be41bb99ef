SELECT codigo_operadora_do_voo, flight.* EXCLUDE (codigo_operadora_do_voo), nome_operadora
FROM yearly_rows JOIN carriers USING (codigo_operadora_do_voo)
WHERE file_year = 2019 AND table_name = 'flights_narrow'
