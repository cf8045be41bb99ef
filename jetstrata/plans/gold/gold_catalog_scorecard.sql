WITH punctuality AS (
    SELECT ano, codigo_operadora_do_voo, nome_operadora, count(*) AS flights,
        count(*) FILTER (atraso_na_partida >= 15) AS late_flights,
        late_flights / flights AS late_share
    FROM clean LEFT JOIN carrier_names USING (codigo_operadora_do_voo)
    GROUP BY ano, codigo_operadora_do_voo, nome_operadora
),
places AS (
    SELECT ano, codigo_operadora_do_voo,
        rank() OVER (PARTITION BY ano ORDER BY late_share)::INTEGER AS place
    FROM (FROM punctuality QUALIFY flights * 100 >= sum(flights) OVER (PARTITION BY ano))
),
cancellations AS (
    SELECT ano, codigo_operadora_do_voo,
        count(*) FILTER (cancelled_int = 1) / count(*) AS cancelled_share
    FROM judged_rows WHERE table_name = 'flights_wide' GROUP BY ALL
),
causes AS (
    SELECT ano, codigo_operadora_do_voo,
        unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS main_cause,
        unnest([
            carrier_delay_int, weather_delay_int, nas_delay_int, security_delay_int,
            late_aircraft_delay_int
        ]) AS delay
    FROM yearly_rows
),
main_causes AS (
    SELECT ano, codigo_operadora_do_voo, main_cause FROM causes WHERE delay > 0
    GROUP BY ano, codigo_operadora_do_voo, main_cause
    QUALIFY row_number() OVER (
        PARTITION BY ano, codigo_operadora_do_voo ORDER BY sum(delay) DESC, main_cause
    ) = 1
)
FROM punctuality
FULL JOIN places USING (ano, codigo_operadora_do_voo)
FULL JOIN cancellations USING (ano, codigo_operadora_do_voo)
FULL JOIN main_causes USING (ano, codigo_operadora_do_voo)
WHERE ano IS NOT NULL AND codigo_operadora_do_voo IS NOT NULL
