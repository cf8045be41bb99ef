WITH digits AS (
    SELECT source_file,
        TRY_CAST(regexp_extract(
            lpad(replace(nullif(COLUMNS('^(\w*dep_time|wheels_\w+|arr_time)$'), ''), '.0', ''),
                4, '0'),
            '^(([01][0-9]|2[0-3])[0-5][0-9]|2400)$'
        ) AS BIGINT) AS '\1_hhmm',
        TRY_CAST(regexp_extract(
            COLUMNS('^(\w+_delay|taxi_\w+|air_time|actual_elapsed_time)$'),
            '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1
        ) AS INTEGER)::BIGINT AS '\1'
    FROM report_rows JOIN any_years USING (source_file)
),
timed AS (
    SELECT *, COLUMNS('^(\w+)_hhmm$') // 100 * 60 + COLUMNS('^(\w+)_hhmm$') % 100 AS '\1'
    FROM digits
),
gaps AS (
    SELECT source_file,
        (crs_dep_time + dep_delay - dep_time) % 1440 AS dep_time,
        (dep_time + taxi_out - wheels_off) % 1440 AS wheels_off,
        (wheels_off + air_time - wheels_on) % 1440 AS wheels_on,
        (wheels_on + taxi_in - arr_time) % 1440 AS arr_time,
        taxi_out + air_time + taxi_in - actual_elapsed_time AS actual_elapsed_time,
        carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay - arr_delay
            AS arr_delay
    FROM timed
)
SELECT source_file, column_name, count(gap) AS rows_checked,
    count(*) FILTER (gap <> 0) AS rows_broken
FROM gaps UNPIVOT INCLUDE NULLS (gap FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
GROUP BY source_file, column_name
