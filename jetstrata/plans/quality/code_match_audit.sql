WITH used (code_role, code, flights) AS (
    SELECT 'carrier', codigo_operadora_do_voo, count(*) FROM clean GROUP BY ALL
    UNION ALL SELECT 'origin', aeroporto_origem, count(*) FROM clean GROUP BY ALL
    UNION ALL SELECT 'dest', aeroporto_destino, count(*) FROM clean GROUP BY ALL
),
matched AS (
    SELECT *, if(
        code_role = 'carrier',
        (SELECT count(*) FROM carriers WHERE codigo_operadora_do_voo = used.code),
        (SELECT count(*) FROM airports WHERE codigo_aeroporto = used.code)
    ) AS dimension_rows
    FROM used
)
SELECT *, flights * (dimension_rows - 1) AS row_change FROM matched WHERE dimension_rows <> 1
