WITH late AS (
    SELECT *, departed_at - lag(departed_at) OVER in_time > INTERVAL 120 MINUTE AS after_gap
    FROM clean_messages WHERE atraso_na_partida >= 15
    WINDOW in_time AS (PARTITION BY aeroporto_origem ORDER BY departed_at)
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY aeroporto_origem ORDER BY departed_at)
        AS episode
    FROM late
)
SELECT aeroporto_origem, min(departed_at) AS first_departure, max(departed_at) AS last_departure,
    count(*) AS reports, max(atraso_na_partida) AS max_delay
FROM numbered GROUP BY aeroporto_origem, episode HAVING reports >= 2
