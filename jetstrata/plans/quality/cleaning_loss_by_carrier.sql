WITH fates AS (
    SELECT source_file, coalesce(op_carrier, '') AS carrier, CASE
        WHEN is_clean THEN 'kept'
        WHEN cancelled_int = 1 THEN 'cancelled'
        WHEN diverted_int = 1 THEN 'diverted'
        WHEN replace(dep_time, '.0', '') LIKE '2400%' THEN 'midnight'
        ELSE 'other'
    END AS fate
    FROM yearly_rows
)
SELECT source_file, carrier, count(*) AS raw_rows,
    count(*) FILTER (fate = 'kept') AS kept,
    count(*) FILTER (fate = 'cancelled') AS lost_cancelled,
    count(*) FILTER (fate = 'diverted') AS lost_diverted,
    count(*) FILTER (fate = 'midnight') AS lost_midnight,
    count(*) FILTER (fate = 'other') AS lost_other,
    count(*) FILTER (fate <> 'kept') / count(*) AS lost_share
FROM fates GROUP BY source_file, carrier
