-- Named subqueries that the SQL statement of every job may use.
report_rows AS (
    SELECT *, 'flights_wide' AS table_name FROM flights_wide
    UNION ALL BY NAME
    SELECT * RENAME (op_unique_carrier AS op_carrier), 'flights_narrow' AS table_name
    FROM flights_narrow
    UNION ALL BY NAME
    SELECT * RENAME (op_unique_carrier AS op_carrier), 'flight_feed' AS table_name FROM flight_feed
    UNION ALL BY NAME SELECT *, 'aircraft_legs' AS table_name FROM aircraft_legs
),
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
        lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
    ) AS fields, regexp_full_match(line_text, ' *') AS is_blank
    FROM (
        SELECT 'header' AS kind, NULL::BIGINT AS line_id, file_name, header_line AS line_text
        FROM flight_files
        UNION ALL SELECT 'flight', line_id, file_name, line_text FROM flight_lines
        UNION ALL SELECT 'resent header', NULL, file_name, header_line FROM resent_files
        UNION ALL SELECT 'resent', line_id, file_name, line_text FROM resent_lines
        UNION ALL SELECT 'airport', line_no, NULL, line_text FROM airport_lines
    )
),
all_headers AS (
    SELECT if(kind = 'header', 'flight', 'resent') AS kind, file_name, line_text AS header_line,
        list_transform(fields, lambda name, place: coalesce(name, '_c' || (place - 1))) AS names,
        CASE WHEN file_name = '20.csv' AND '2020.csv' NOT IN (SELECT file_name FROM flight_files)
            THEN '2020.csv' ELSE file_name END AS bronze_name
    FROM split_lines WHERE split_lines.kind LIKE '%header'
),
headers AS (SELECT * EXCLUDE (kind) FROM all_headers WHERE kind = 'flight'),
airport_records AS (
    SELECT line_id, fields FROM split_lines WHERE kind = 'airport' AND NOT is_blank
),
text_records AS (
    SELECT kind || '_lines' AS table_name, file_name,
        fields[list_position(names, 'FL_DATE')] AS fl_date,
        fields[coalesce(
            list_position(names, 'OP_CARRIER'), list_position(names, 'OP_UNIQUE_CARRIER')
        )] AS op_carrier,
        fields[list_position(names, 'OP_CARRIER_FL_NUM')] AS op_carrier_fl_num,
        fields[list_position(names, 'ORIGIN')] AS origin,
        fields[list_position(names, 'DEST')] AS dest,
        fields[list_position(names, 'DEP_TIME')] AS dep_time,
        fields[list_position(names, 'DEP_DELAY')] AS dep_delay,
        fields[list_position(names, 'AIR_TIME')] AS air_time,
        fields[list_position(names, 'DISTANCE')] AS distance
    FROM split_lines JOIN all_headers USING (kind, file_name)
    WHERE NOT is_blank
),
flight_records AS (
    SELECT * EXCLUDE (table_name) FROM text_records WHERE table_name = 'flight_lines'
),
parsed_rows AS (
    SELECT *,
        TRY_CAST(regexp_extract(
            COLUMNS('^(op_carrier_fl_num|air_time|distance|cancelled|diverted|\w+_delay)$'),
            '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1
        ) AS INTEGER) AS '\1_int',
        nullif(regexp_extract(
            lpad(replace(nullif(COLUMNS('^(dep_time|crs_\w{3}_time)$'), ''), '.0', ''), 4, '0'),
            '^([01][0-9]|2[0-3])[0-5][0-9]$'
        ), '') AS '\1_hhmm',
        regexp_extract(
            fl_date, '(?s)^ *([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)? *$',
            ['y', 'm', 'd']
        ) AS day_parts
    FROM (FROM report_rows UNION ALL BY NAME FROM text_records)
),
typed_rows AS (
    SELECT *,
        TRY_CAST(
            nullif(day_parts.y, '0000') || '-' || coalesce(nullif(day_parts.m, ''), '1')
                || '-' || coalesce(nullif(day_parts.d, ''), '1') AS DATE
        ) AS data_do_voo,
        nullif(op_carrier, '') AS codigo_operadora_do_voo,
        op_carrier_fl_num_int AS numero_de_voo_da_operadora,
        nullif(origin, '') AS aeroporto_origem,
        nullif(dest, '') AS aeroporto_destino,
        dep_time_hhmm[1:2] || ':' || dep_time_hhmm[3:4] AS hora_da_partida,
        dep_delay_int AS atraso_na_partida,
        air_time_int AS tempo_de_voo,
        distance_int AS distancia
    FROM parsed_rows
),
judged_rows AS (
    SELECT *,
        struct_pack(
            data_do_voo, codigo_operadora_do_voo, numero_de_voo_da_operadora, aeroporto_origem,
            aeroporto_destino, hora_da_partida, atraso_na_partida, tempo_de_voo, distancia
        ) AS flight,
        (data_do_voo || codigo_operadora_do_voo || numero_de_voo_da_operadora || aeroporto_origem
            || aeroporto_destino || atraso_na_partida || tempo_de_voo || distancia
        ) IS NOT NULL AS is_clean_but_for_time,
        is_clean_but_for_time AND hora_da_partida IS NOT NULL AS is_clean,
        year(data_do_voo)::INTEGER AS ano,
        month(data_do_voo)::INTEGER AS mes,
        data_do_voo + (hora_da_partida::TIME - to_minutes(atraso_na_partida)) AS scheduled_at,
        scheduled_at + to_minutes(atraso_na_partida) AS departed_at
    FROM typed_rows
),
years AS (
    SELECT range::INTEGER AS file_year, range || '.csv' AS source_file FROM range(2009, 2020)
),
yearly_rows AS (FROM judged_rows JOIN years USING (source_file)),
any_years AS (
    SELECT range::INTEGER AS file_year, printf('%04d.csv', range) AS source_file FROM range(10000)
    UNION ALL SELECT 2020, '20.csv'
),
any_yearly_rows AS (FROM judged_rows JOIN any_years USING (source_file)),
clean AS (
    SELECT flight.*, flight, file_year, ano, mes, scheduled_at, departed_at
    FROM yearly_rows WHERE is_clean
),
distinct_flights AS (SELECT DISTINCT * EXCLUDE (file_year) FROM clean),
clean_records AS (FROM judged_rows WHERE table_name = 'flight_lines' AND is_clean),
clean_messages AS (
    SELECT DISTINCT message_id, sent_at, flight.*, flight, departed_at
    FROM judged_rows WHERE table_name = 'flight_feed' AND is_clean
),
latest_messages AS (
    SELECT *, count(*) OVER same_flight AS versions,
        first_value(atraso_na_partida) OVER (same_flight ORDER BY sent_at, message_id)
            AS first_delay
    FROM clean_messages
    WINDOW same_flight AS (
        PARTITION BY data_do_voo, codigo_operadora_do_voo, numero_de_voo_da_operadora,
            aeroporto_origem, aeroporto_destino
    )
    QUALIFY row_number() OVER (same_flight ORDER BY sent_at DESC, message_id DESC) = 1
),
merged_flights AS (
    SELECT flight, NULL::BIGINT AS message_id, 'kept' AS outcome
    FROM clean ANTI JOIN latest_messages USING (
        data_do_voo, codigo_operadora_do_voo, numero_de_voo_da_operadora, aeroporto_origem,
        aeroporto_destino
    )
    UNION ALL
    SELECT DISTINCT report.flight, message_id, if(clean.file_year IS NULL, 'inserted', 'updated')
    FROM latest_messages AS report LEFT JOIN clean USING (
        data_do_voo, codigo_operadora_do_voo, numero_de_voo_da_operadora, aeroporto_origem,
        aeroporto_destino
    )
),
flown_legs AS (
    SELECT report_id, upper(trim(tail_num, ' ')) AS tail_num, flight.*, ano,
        data_do_voo + strptime(crs_dep_time_hhmm, '%H%M')::TIME AS due_at,
        epoch(due_at)::BIGINT // 60 + atraso_na_partida AS left_minute,
        epoch(due_at)::BIGINT // 60 + arr_delay_int + (1440 + date_diff(
            'minute', strptime(crs_dep_time_hhmm, '%H%M'), strptime(crs_arr_time_hhmm, '%H%M')
        )) % 1440 AS arrived_minute,
        coalesce(arr_delay_int, 0) AS arrival_delay, late_aircraft_delay_int AS claimed
    FROM judged_rows
    WHERE table_name = 'aircraft_legs' AND (
        data_do_voo || codigo_operadora_do_voo || numero_de_voo_da_operadora || aeroporto_origem
        || aeroporto_destino || crs_dep_time_hhmm
    ) IS NOT NULL
    QUALIFY report_id = max(report_id) OVER (
        PARTITION BY data_do_voo, codigo_operadora_do_voo, numero_de_voo_da_operadora,
            aeroporto_origem, aeroporto_destino, crs_dep_time_hhmm
    ) AND trim(tail_num, ' ') <> '' AND cancelled_int IS DISTINCT FROM 1
),
ordered_legs AS (
    SELECT *, (
        SELECT report_id FROM flown_legs WHERE tail_num = own.tail_num AND due_at < own.due_at
        ORDER BY due_at DESC, report_id LIMIT 1
    ) AS previous_id
    FROM flown_legs AS own
),
aircraft_claims AS (
    SELECT leg.*, earlier.report_id AS inbound, greatest(0, least(
        leg.claimed, coalesce(leg.atraso_na_partida, 0), coalesce(earlier.arrival_delay, 0)
    )) AS supported
    FROM (FROM ordered_legs WHERE claimed > 0) AS leg
    LEFT JOIN flown_legs AS earlier ON earlier.report_id = previous_id
        AND earlier.aeroporto_destino = leg.aeroporto_origem
        AND earlier.due_at >= leg.due_at - INTERVAL 1 DAY
),
carriers AS (
    SELECT DISTINCT code AS codigo_operadora_do_voo, description AS nome_operadora
    FROM carriers_raw WHERE code <> '' AND description <> ''
),
carrier_names AS (
    SELECT codigo_operadora_do_voo, min(nome_operadora) AS nome_operadora FROM carriers GROUP BY ALL
),
airport_editions AS (
    FROM (
        SELECT 'old', _c1, _c2, _c3, _c4 FROM airports_raw
        UNION ALL SELECT 'new', fields[2], fields[3], fields[4], fields[5] FROM airport_records
    ) AS entries (edition, nome_do_aeroporto, nome_da_cidade, pais, codigo_aeroporto)
    WHERE nome_do_aeroporto NOT IN ('', 'PlÃ¡cido de Castro') AND nome_da_cidade <> ''
        AND pais <> '' AND codigo_aeroporto NOT IN ('', 'SIA')
),
airports AS (SELECT * EXCLUDE (edition) FROM airport_editions WHERE edition = 'old'),
airport_entries AS (
    FROM airports
    QUALIFY row_number() OVER (
        PARTITION BY codigo_aeroporto ORDER BY nome_do_aeroporto, nome_da_cidade, pais
    ) = 1
),
main_hub AS (
    SELECT aeroporto_origem AS hub FROM clean GROUP BY hub ORDER BY count(*) DESC, hub LIMIT 1
)
