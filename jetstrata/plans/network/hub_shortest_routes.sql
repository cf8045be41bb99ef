WITH RECURSIVE legs AS (
    SELECT ano, aeroporto_origem, aeroporto_destino, distancia
    FROM clean WHERE distancia > 0 GROUP BY ano, aeroporto_origem, aeroporto_destino, distancia
    QUALIFY row_number() OVER (
        PARTITION BY ano, aeroporto_origem, aeroporto_destino ORDER BY count(*) DESC, distancia
    ) = 1
),
-- The fewest miles with exactly so many legs. No best chain has more legs than there are airports.
chains (ano, hub, codigo_aeroporto, leg_count, miles) AS (
    SELECT ano, hub, aeroporto_destino, 1, distancia::BIGINT
    FROM legs JOIN main_hub ON aeroporto_origem = hub
    UNION ALL
    SELECT chains.ano, hub, aeroporto_destino, leg_count + 1, min(miles + distancia)
    FROM chains JOIN legs ON legs.ano = chains.ano AND aeroporto_origem = codigo_aeroporto
    WHERE leg_count < (SELECT count(DISTINCT aeroporto_destino) FROM legs)
    GROUP BY ALL
)
SELECT ano, hub, codigo_aeroporto, min(leg_count) AS fewest_legs, min(miles) AS fewest_miles
FROM chains WHERE codigo_aeroporto <> hub GROUP BY ALL
