WITH RECURSIVE flown AS (
    SELECT data_do_voo, aeroporto_origem, aeroporto_destino, departed_at,
        departed_at + to_minutes(tempo_de_voo) AS landed_at
    FROM distinct_flights WHERE tempo_de_voo > 0
),
journeys AS (
    SELECT data_do_voo, hub, aeroporto_destino AS codigo_aeroporto, landed_at
    FROM flown JOIN main_hub ON aeroporto_origem = hub
    UNION
    SELECT flown.data_do_voo, hub, aeroporto_destino, flown.landed_at
    FROM journeys JOIN flown
        ON flown.data_do_voo = journeys.data_do_voo AND aeroporto_origem = codigo_aeroporto
        AND departed_at >= journeys.landed_at + INTERVAL 30 MINUTE
)
SELECT data_do_voo, hub, codigo_aeroporto, min(landed_at) AS earliest_arrival
FROM journeys WHERE codigo_aeroporto <> hub GROUP BY ALL
