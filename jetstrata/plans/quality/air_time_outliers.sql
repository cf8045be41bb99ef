WITH centred AS (
    SELECT *, abs(tempo_de_voo - route_median) AS deviation
    FROM clean JOIN (
        SELECT aeroporto_origem, aeroporto_destino, median(tempo_de_voo::DOUBLE) AS route_median
        FROM clean GROUP BY ALL HAVING count(*) >= 5
    ) USING (aeroporto_origem, aeroporto_destino)
)
SELECT flight.*, route_median, route_mad
FROM centred JOIN (
    SELECT aeroporto_origem, aeroporto_destino, median(deviation) AS route_mad
    FROM centred GROUP BY ALL
) USING (aeroporto_origem, aeroporto_destino)
WHERE deviation > 10 * greatest(route_mad, 1)
