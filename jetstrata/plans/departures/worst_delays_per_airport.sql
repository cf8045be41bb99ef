SELECT row_number() OVER worst_first::INTEGER AS place, flight.*
FROM distinct_flights
WINDOW worst_first AS (PARTITION BY aeroporto_origem ORDER BY atraso_na_partida DESC, flight)
QUALIFY place <= 10
