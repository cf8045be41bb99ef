WITH sorted AS (
    SELECT ano, aeroporto_origem, count(*) AS flights, list_sort(list(atraso_na_partida)) AS delays
    FROM clean GROUP BY ano, aeroporto_origem
)
SELECT ano, aeroporto_origem, flights,
    delays[(flights * 50 + 99) // 100] AS p50,
    delays[(flights * 90 + 99) // 100] AS p90,
    delays[(flights * 99 + 99) // 100] AS p99
FROM sorted
