WITH RECURSIVE links AS (FROM aircraft_claims WHERE supported > 0),
chains AS (
    SELECT inbound AS first_leg, report_id, supported, due_at FROM links
    WHERE inbound NOT IN (SELECT report_id FROM links)
    UNION ALL
    SELECT first_leg, links.report_id, links.supported, links.due_at
    FROM chains JOIN links ON links.inbound = chains.report_id
)
SELECT leg.report_id, tail_num, data_do_voo, codigo_operadora_do_voo, numero_de_voo_da_operadora,
    aeroporto_origem, aeroporto_destino, arrival_delay, count(*) AS delayed_flights,
    sum(supported)::BIGINT AS knock_on_minutes, max(chains.due_at) AS last_scheduled_at
FROM chains JOIN flown_legs AS leg ON leg.report_id = first_leg
GROUP BY ALL
