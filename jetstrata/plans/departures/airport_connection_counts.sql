WITH flown AS (
    SELECT *, departed_at + to_minutes(tempo_de_voo) AS landed_at
    FROM distinct_flights WHERE tempo_de_voo > 0
),
per_inbound AS (
    SELECT inbound.ano, inbound.flight, count(outbound.departed_at) AS options
    FROM flown AS inbound LEFT JOIN flown AS outbound
        ON outbound.codigo_operadora_do_voo = inbound.codigo_operadora_do_voo
        AND outbound.aeroporto_origem = inbound.aeroporto_destino
        AND outbound.aeroporto_destino <> inbound.aeroporto_origem
        AND outbound.departed_at >= inbound.landed_at + INTERVAL 30 MINUTE
        AND outbound.departed_at <= inbound.landed_at + INTERVAL 180 MINUTE
    GROUP BY ALL
)
SELECT ano, flight.codigo_operadora_do_voo, flight.aeroporto_destino AS codigo_aeroporto,
    count(*) AS inbound_flights, count(*) FILTER (options > 0) AS connected_flights,
    sum(options)::BIGINT AS connections
FROM per_inbound GROUP BY ALL
