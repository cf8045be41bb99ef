WITH accepted AS (
    SELECT file_name FROM (SELECT file_name, unnest(names) AS name FROM headers)
    WHERE name IN (
        'FL_DATE', 'OP_CARRIER', 'OP_UNIQUE_CARRIER', 'OP_CARRIER_FL_NUM', 'ORIGIN', 'DEST',
        'DEP_TIME', 'DEP_DELAY', 'AIR_TIME', 'DISTANCE'
    )
    GROUP BY file_name
    HAVING count(*) = 9 AND count(DISTINCT replace(name, '_UNIQUE', '')) = 9
)
SELECT file_name, flight.*, nome_operadora
FROM clean_records JOIN accepted USING (file_name) JOIN carriers USING (codigo_operadora_do_voo)
