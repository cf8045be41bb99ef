WITH shared AS (
    SELECT *, count(*) OVER (
        PARTITION BY ano, aeroporto_origem, aeroporto_destino, codigo_operadora_do_voo
    ) AS carrier_flights
    FROM clean
)
SELECT ano, aeroporto_origem, aeroporto_destino, count(*) AS flights,
    count(DISTINCT codigo_operadora_do_voo) AS carriers, sum(distancia)::BIGINT AS total_distance,
    avg(tempo_de_voo) AS mean_air_time, avg(atraso_na_partida) AS mean_delay,
    min_by(codigo_operadora_do_voo, (-carrier_flights, codigo_operadora_do_voo)) AS top_carrier,
    max(carrier_flights) / count(*) AS top_share
FROM shared GROUP BY ALL
