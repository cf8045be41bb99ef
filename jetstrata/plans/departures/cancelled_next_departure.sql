WITH cancelled AS (
    FROM (
        SELECT DISTINCT data_do_voo, codigo_operadora_do_voo, numero_de_voo_da_operadora,
            aeroporto_origem, aeroporto_destino,
            data_do_voo + strptime(crs_dep_time_hhmm, '%H%M')::TIME AS scheduled_at
        FROM judged_rows WHERE table_name = 'flights_wide' AND cancelled_int = 1
    )
    WHERE COLUMNS(*) IS NOT NULL
),
followed AS (
    SELECT cancelled.*, min(struct_pack(
        next_departed_at := clean.departed_at,
        next_carrier := clean.codigo_operadora_do_voo,
        next_number := clean.numero_de_voo_da_operadora
    )) AS following_flight
    FROM cancelled LEFT JOIN clean
        ON clean.aeroporto_origem = cancelled.aeroporto_origem
        AND clean.aeroporto_destino = cancelled.aeroporto_destino
        AND clean.departed_at >= cancelled.scheduled_at
    GROUP BY ALL
)
SELECT followed.* EXCLUDE (following_flight), following_flight.*,
    date_diff('minute', scheduled_at, following_flight.next_departed_at) AS wait_minutes
FROM followed
