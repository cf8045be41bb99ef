SELECT flight.* REPLACE ('00:00' AS hora_da_partida)
FROM yearly_rows
WHERE is_clean_but_for_time AND replace(dep_time, '.0', '') LIKE '2400%'
