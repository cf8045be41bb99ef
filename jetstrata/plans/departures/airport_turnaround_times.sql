WITH sorted AS (
    SELECT leg.ano, leg.aeroporto_origem, count(*) AS turns,
        list_sort(list(leg.left_minute - earlier.arrived_minute)) AS minutes
    FROM ordered_legs AS leg JOIN flown_legs AS earlier ON earlier.report_id = previous_id
    WHERE earlier.aeroporto_destino = leg.aeroporto_origem
        AND earlier.due_at >= leg.due_at - INTERVAL 1 DAY
        AND earlier.arrived_minute <= leg.left_minute
    GROUP BY ALL
)
SELECT ano, aeroporto_origem, turns,
    minutes[(turns * 10 + 99) // 100] AS p10,
    minutes[(turns * 50 + 99) // 100] AS p50,
    minutes[(turns * 90 + 99) // 100] AS p90
FROM sorted
