WITH newer AS (SELECT DISTINCT * EXCLUDE (edition) FROM airport_editions WHERE edition = 'new')
SELECT *, 'unchanged' AS status FROM (FROM newer INTERSECT FROM airports)
UNION ALL
SELECT *, if(codigo_aeroporto IN (SELECT codigo_aeroporto FROM airports), 'changed', 'added')
FROM (FROM newer EXCEPT FROM airports)
UNION ALL
SELECT DISTINCT *, 'retained' FROM airports ANTI JOIN newer USING (codigo_aeroporto)
