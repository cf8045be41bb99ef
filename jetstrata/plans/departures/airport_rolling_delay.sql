SELECT DISTINCT aeroporto_origem, data_do_voo,
    count(*) OVER one_day AS flights, avg(atraso_na_partida) OVER one_day AS mean_delay,
    count(*) OVER four_weeks AS flights_28d,
    avg(atraso_na_partida) OVER four_weeks AS mean_delay_28d
FROM clean
WINDOW one_day AS (PARTITION BY aeroporto_origem, data_do_voo),
    four_weeks AS (
        PARTITION BY aeroporto_origem ORDER BY data_do_voo RANGE INTERVAL 27 DAY PRECEDING
    )
