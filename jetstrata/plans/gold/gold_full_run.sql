WITH flown AS (FROM any_yearly_rows WHERE is_clean),
ranked AS (
    SELECT ano, codigo_operadora_do_voo FROM flown GROUP BY ano, codigo_operadora_do_voo
    QUALIFY count(*) * 100 >= sum(count(*)) OVER (PARTITION BY ano)
),
airport_days AS (
    SELECT data_do_voo, aeroporto_origem FROM flown
    UNION SELECT data_do_voo, aeroporto_destino FROM flown
),
city_pairs AS (
    SELECT DISTINCT ano, list_sort([[a.pais, a.nome_da_cidade], [b.pais, b.nome_da_cidade]])
    FROM flown
    JOIN airport_entries AS a ON a.codigo_aeroporto = aeroporto_origem
    JOIN airport_entries AS b ON b.codigo_aeroporto = aeroporto_destino
),
cells AS (
    SELECT count(*) AS flights FROM flown
    GROUP BY CUBE (ano, codigo_operadora_do_voo, aeroporto_origem)
)
SELECT 'flights_enriched' AS dataset, count(*) AS rows_written FROM flown
UNION ALL SELECT 'carrier_yearly_ranking', count(*) FROM ranked
UNION ALL SELECT 'airport_daily_traffic', count(*) FROM airport_days
UNION ALL SELECT 'city_pair_traffic', count(*) FROM city_pairs
UNION ALL SELECT 'delay_cube', count(*) FROM cells WHERE flights > 0
UNION ALL
SELECT 'carrier_monthly_delays', count(DISTINCT (ano, mes, codigo_operadora_do_voo)) FROM flown
UNION ALL
SELECT 'route_yearly_summary', count(DISTINCT (ano, aeroporto_origem, aeroporto_destino)) FROM flown
UNION ALL
SELECT 'delay_by_weekday_hour', count(DISTINCT (isodow(data_do_voo), hour(scheduled_at))) FROM flown
UNION ALL
SELECT 'carrier_daily_totals', count(DISTINCT (data_do_voo, codigo_operadora_do_voo)) FROM flown
UNION ALL SELECT 'service_sketches', count(DISTINCT (ano, aeroporto_origem)) FROM flown
