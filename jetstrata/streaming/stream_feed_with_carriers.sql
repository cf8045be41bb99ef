SELECT message_id, sent_at, flight.*, nome_operadora
FROM clean_messages LEFT JOIN carrier_names USING (codigo_operadora_do_voo)
