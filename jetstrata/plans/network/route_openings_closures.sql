WITH flown AS (
    SELECT ano, codigo_operadora_do_voo, aeroporto_origem, aeroporto_destino, count(*) AS flights
    FROM clean GROUP BY ALL
)
SELECT ano, codigo_operadora_do_voo, aeroporto_origem, aeroporto_destino,
    if(earlier.flights IS NULL, 'opened', 'closed') AS route_change,
    coalesce(flown.flights, earlier.flights) AS flights
FROM flown FULL JOIN (SELECT * REPLACE (ano + 1 AS ano) FROM flown) AS earlier
    USING (ano, codigo_operadora_do_voo, aeroporto_origem, aeroporto_destino)
WHERE ano BETWEEN 2010 AND 2019 AND (flown.flights IS NULL OR earlier.flights IS NULL)
