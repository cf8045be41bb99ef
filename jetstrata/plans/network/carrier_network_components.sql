WITH RECURSIVE links (ano, mes, codigo_operadora_do_voo, codigo_aeroporto, neighbour) AS (
    SELECT ano, mes, codigo_operadora_do_voo, aeroporto_origem, aeroporto_destino FROM clean
    UNION SELECT ano, mes, codigo_operadora_do_voo, aeroporto_destino, aeroporto_origem FROM clean
),
reached AS (
    SELECT * EXCLUDE (neighbour), codigo_aeroporto AS reached_from FROM links
    UNION
    SELECT ano, mes, codigo_operadora_do_voo, neighbour, reached_from
    FROM reached JOIN links USING (ano, mes, codigo_operadora_do_voo, codigo_aeroporto)
    WHERE reached_from < neighbour
),
labelled AS (
    SELECT * EXCLUDE (reached_from), min(reached_from) AS component FROM reached GROUP BY ALL
)
SELECT *,
    count(*) OVER (PARTITION BY ano, mes, codigo_operadora_do_voo, component) AS component_size
FROM labelled
