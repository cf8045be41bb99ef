SELECT file_name, bronze_name,
    TRY_CAST(regexp_extract(bronze_name, '^([0-9]{4})\.csv$', 1) AS INTEGER) AS file_year,
    len(names)::INTEGER AS column_count,
    (SELECT count(*) FROM flight_records WHERE file_name = headers.file_name) AS record_count
FROM headers
