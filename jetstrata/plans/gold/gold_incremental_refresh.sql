WITH totals AS (
    SELECT is_merged, flight.data_do_voo, flight.codigo_operadora_do_voo, count(*) AS flights,
        count(*) FILTER (flight.atraso_na_partida >= 15) AS late_flights,
        sum(flight.atraso_na_partida)::BIGINT AS total_delay,
        max(flight.atraso_na_partida) AS max_delay
    FROM (
        SELECT false AS is_merged, flight FROM clean
        UNION ALL SELECT true, flight FROM merged_flights
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (is_merged), count(*) = 1 AS changed
FROM totals GROUP BY ALL HAVING bool_or(is_merged)
