SELECT isodow(data_do_voo)::INTEGER AS day_of_week, hour(scheduled_at)::INTEGER AS scheduled_hour,
    count(*) AS flights,
    count(*) FILTER (atraso_na_partida < 0) AS early,
    count(*) FILTER (atraso_na_partida BETWEEN 0 AND 14) AS delay_0_14,
    count(*) FILTER (atraso_na_partida BETWEEN 15 AND 59) AS delay_15_59,
    count(*) FILTER (atraso_na_partida BETWEEN 60 AND 179) AS delay_60_179,
    count(*) FILTER (atraso_na_partida >= 180) AS delay_180_up,
    avg(atraso_na_partida) AS mean_delay
FROM clean GROUP BY ALL
