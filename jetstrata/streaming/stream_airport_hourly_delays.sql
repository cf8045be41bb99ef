SELECT aeroporto_origem, date_trunc('hour', departed_at) AS hour_start, count(*) AS reports,
    count(*) FILTER (atraso_na_partida >= 15) AS late_reports, avg(atraso_na_partida) AS mean_delay,
    max(atraso_na_partida) AS max_delay
FROM clean_messages GROUP BY ALL
