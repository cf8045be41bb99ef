WITH located AS (
    SELECT clean.*, list_sort([[a.pais, a.nome_da_cidade], [b.pais, b.nome_da_cidade]]) AS pair
    FROM clean
    JOIN airport_entries AS a ON a.codigo_aeroporto = aeroporto_origem
    JOIN airport_entries AS b ON b.codigo_aeroporto = aeroporto_destino
)
SELECT ano, pair[1][1] AS country_a, pair[1][2] AS city_a, pair[2][1] AS country_b,
    pair[2][2] AS city_b, count(*) AS flights, count(DISTINCT codigo_operadora_do_voo) AS carriers,
    sum(distancia)::BIGINT AS total_distance, country_a <> country_b AS international
FROM located GROUP BY ano, pair
