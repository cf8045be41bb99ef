WITH large AS (
    SELECT ano, codigo_operadora_do_voo, count(*) AS flights,
        count(*) FILTER (atraso_na_partida < 15) / count(*) AS on_time_share
    FROM clean GROUP BY ano, codigo_operadora_do_voo
    QUALIFY count(*) * 100 >= sum(count(*)) OVER (PARTITION BY ano)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY ano ORDER BY on_time_share DESC)::INTEGER AS place
    FROM large
)
SELECT ranked.*, earlier.place AS previous_place, earlier.on_time_share AS previous_share
FROM ranked LEFT JOIN ranked AS earlier
    ON earlier.codigo_operadora_do_voo = ranked.codigo_operadora_do_voo
    AND earlier.ano = ranked.ano - 1
