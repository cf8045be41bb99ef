WITH reported AS (
    SELECT aeroporto_origem, aeroporto_destino, distancia, count(*) AS flights,
        first_value(distancia) OVER (
            PARTITION BY aeroporto_origem, aeroporto_destino ORDER BY count(*) DESC, distancia
        ) AS usual_distance
    FROM clean GROUP BY aeroporto_origem, aeroporto_destino, distancia
),
places AS (
    SELECT _c4 AS code, radians(_c6) AS north, radians(_c7) AS east
    FROM airports_raw WHERE abs(_c6) <= 90 AND abs(_c7) <= 180
    QUALIFY row_number() OVER (PARTITION BY _c4 ORDER BY _c6, _c7) = 1
)
SELECT aeroporto_origem, aeroporto_destino, sum(flights)::BIGINT AS flights, usual_distance,
    sum(if(distancia <> usual_distance, flights, 0))::BIGINT AS deviating_flights,
    2 * 3958.8 * asin(sqrt(
        sin((b.north - a.north) / 2) ** 2
        + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2
    )) AS sphere_miles
FROM reported
LEFT JOIN places AS a ON a.code = aeroporto_origem
LEFT JOIN places AS b ON b.code = aeroporto_destino
GROUP BY ALL
