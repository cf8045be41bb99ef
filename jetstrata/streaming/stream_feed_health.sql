WITH placed AS (
    SELECT *,
        time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS period_start
    FROM judged_rows WHERE table_name = 'flight_feed'
)
SELECT period_start, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER (NOT is_clean) AS rejected,
    count(DISTINCT message_id) FILTER (is_clean AND sent_at::DATE - data_do_voo >= 2) AS stale
FROM placed GROUP BY period_start
