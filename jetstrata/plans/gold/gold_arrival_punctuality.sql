SELECT ano, codigo_operadora_do_voo, count(*) AS flights,
    count(*) FILTER (dep_delay_int >= 15) AS late_departures,
    count(*) FILTER (arr_delay_int >= 15) AS late_arrivals,
    count(*) FILTER (dep_delay_int >= 15 AND arr_delay_int < 15) AS recovered_flights,
    avg(arr_delay_int) AS mean_arrival_delay,
    avg(dep_delay_int::BIGINT - arr_delay_int) AS mean_minutes_gained
FROM any_yearly_rows
WHERE ano IS NOT NULL AND codigo_operadora_do_voo IS NOT NULL
    AND dep_delay_int IS NOT NULL AND arr_delay_int IS NOT NULL
GROUP BY ano, codigo_operadora_do_voo
