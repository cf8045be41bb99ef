SELECT flight.*, DATE '1970-01-01' + hora_da_partida::TIME AS clock_at, scheduled_at, departed_at
FROM clean
