WITH causes AS (
    SELECT ano, codigo_operadora_do_voo,
        unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS cause,
        unnest([
            carrier_delay_int, weather_delay_int, nas_delay_int, security_delay_int,
            late_aircraft_delay_int
        ]) AS delay
    FROM yearly_rows WHERE ano IS NOT NULL AND codigo_operadora_do_voo IS NOT NULL
)
SELECT ano, codigo_operadora_do_voo, cause, count(*) AS flights,
    sum(delay)::BIGINT AS delay_minutes,
    sum(delay) / sum(sum(delay)) OVER (PARTITION BY ano, codigo_operadora_do_voo) AS minute_share
FROM causes WHERE delay > 0 GROUP BY ano, codigo_operadora_do_voo, cause
