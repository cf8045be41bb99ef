WITH late_days AS (
    SELECT struct_pack(
            codigo_operadora_do_voo, numero_de_voo_da_operadora, aeroporto_origem, aeroporto_destino
        ) AS service,
        data_do_voo, max(atraso_na_partida) AS delay
    FROM clean GROUP BY service, data_do_voo HAVING delay >= 15
),
starts AS (
    SELECT service, data_do_voo AS first_day FROM late_days
    EXCEPT SELECT service, data_do_voo + 1 FROM late_days
),
streaks AS (
    SELECT starts.service, first_day, max(data_do_voo) AS last_day,
        count(*)::INTEGER AS day_count, max(delay) AS max_delay
    FROM late_days ASOF JOIN starts
        ON late_days.service = starts.service AND data_do_voo >= first_day
    GROUP BY ALL
)
SELECT service.*, first_day, last_day, day_count, max_delay FROM streaks WHERE day_count >= 3
