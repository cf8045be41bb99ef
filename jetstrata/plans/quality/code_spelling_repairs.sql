WITH used (code_role, code) AS (
    SELECT 'carrier', codigo_operadora_do_voo FROM any_yearly_rows
    UNION ALL SELECT 'origin', aeroporto_origem FROM any_yearly_rows
    UNION ALL SELECT 'dest', aeroporto_destino FROM any_yearly_rows
),
listed (code_role, code) AS (
    SELECT 'carrier', codigo_operadora_do_voo FROM carriers
    UNION SELECT unnest(['origin', 'dest']), codigo_aeroporto FROM airports
),
unlisted AS (FROM used ANTI JOIN listed USING (code_role, code))
SELECT unlisted.code_role, unlisted.code, listed.code AS listed_code, count(*) AS flights
FROM unlisted JOIN listed
    ON listed.code_role = unlisted.code_role AND listed.code = upper(trim(unlisted.code, ' '))
GROUP BY ALL
