SELECT flight.*, count(*) OVER hour_before AS prior_departures,
    avg(atraso_na_partida) OVER hour_before AS prior_mean_delay
FROM distinct_flights
WINDOW hour_before AS (
    PARTITION BY aeroporto_origem ORDER BY departed_at
    RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
)
