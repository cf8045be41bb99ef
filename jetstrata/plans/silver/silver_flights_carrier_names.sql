SELECT data_do_voo, nome_operadora AS operadora_do_voo,
    flight.* EXCLUDE (data_do_voo, codigo_operadora_do_voo)
FROM clean JOIN carriers USING (codigo_operadora_do_voo)
