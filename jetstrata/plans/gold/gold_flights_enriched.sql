SELECT flight.*, ano, mes, nome_operadora,
    a.nome_do_aeroporto AS origin_name, a.nome_da_cidade AS origin_city, a.pais AS origin_country,
    b.nome_do_aeroporto AS dest_name, b.nome_da_cidade AS dest_city, b.pais AS dest_country
FROM clean
LEFT JOIN carrier_names USING (codigo_operadora_do_voo)
LEFT JOIN airport_entries AS a ON a.codigo_aeroporto = aeroporto_origem
LEFT JOIN airport_entries AS b ON b.codigo_aeroporto = aeroporto_destino
