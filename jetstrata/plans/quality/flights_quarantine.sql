WITH rejected AS (
    SELECT *, list_zip(
        ['fl_date', 'op_carrier', 'op_carrier_fl_num', 'origin', 'dest', 'dep_time', 'dep_delay',
            'air_time', 'distance'],
        [fl_date, op_carrier, op_carrier_fl_num, origin, dest, dep_time, dep_delay, air_time,
            distance],
        [data_do_voo::VARCHAR, codigo_operadora_do_voo, numero_de_voo_da_operadora::VARCHAR,
            aeroporto_origem, aeroporto_destino, hora_da_partida, atraso_na_partida::VARCHAR,
            tempo_de_voo::VARCHAR, distancia::VARCHAR]
    ) AS named_raw_typed
    FROM yearly_rows WHERE NOT is_clean
)
SELECT source_file,
    nullif(COLUMNS(['fl_date', 'op_carrier', 'op_carrier_fl_num', 'origin', 'dest', 'dep_time',
        'dep_delay', 'air_time', 'distance']), ''),
    coalesce(list_aggregate(
        [field[1] FOR field IN named_raw_typed IF coalesce(field[2], '') = ''], 'string_agg'
    ), '') AS missing_fields,
    coalesce(list_aggregate(
        [field[1] FOR field IN named_raw_typed IF field[2] <> '' AND field[3] IS NULL], 'string_agg'
    ), '') AS unreadable_fields
FROM rejected
