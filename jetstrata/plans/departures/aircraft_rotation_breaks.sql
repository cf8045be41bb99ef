SELECT leg.report_id, leg.tail_num, leg.data_do_voo, leg.codigo_operadora_do_voo,
    leg.numero_de_voo_da_operadora, leg.aeroporto_origem, leg.aeroporto_destino,
    previous_id AS previous_report_id, earlier.aeroporto_destino AS last_airport,
    date_diff('minute', earlier.due_at, leg.due_at) AS gap_minutes
FROM ordered_legs AS leg JOIN flown_legs AS earlier ON earlier.report_id = previous_id
WHERE earlier.aeroporto_destino <> leg.aeroporto_origem
