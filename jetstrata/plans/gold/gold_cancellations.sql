SELECT ano, mes, codigo_operadora_do_voo, count(*) AS scheduled,
    count(*) FILTER (cancelled_int = 1) AS cancelled,
    count(*) FILTER (diverted_int = 1) AS diverted,
    count(*) FILTER (cancelled_int = 1 AND cancellation_code = 'A') AS by_carrier,
    count(*) FILTER (cancelled_int = 1 AND cancellation_code = 'B') AS by_weather,
    count(*) FILTER (cancelled_int = 1 AND cancellation_code = 'C') AS by_air_system,
    count(*) FILTER (cancelled_int = 1 AND cancellation_code = 'D') AS by_security,
    count(*) FILTER (cancelled_int = 1) - by_carrier - by_weather - by_air_system - by_security
        AS by_unknown,
    count(*) FILTER (cancelled_int = 1) / count(*) AS cancelled_share
FROM judged_rows
WHERE table_name = 'flights_wide' AND ano IS NOT NULL AND codigo_operadora_do_voo IS NOT NULL
GROUP BY ano, mes, codigo_operadora_do_voo
