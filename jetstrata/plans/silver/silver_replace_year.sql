WITH redelivered AS (
    SELECT 2013 AS file_year, flight.* FROM clean_records WHERE file_name = '2013.csv'
)
SELECT * FROM redelivered
UNION ALL
SELECT file_year, flight.* FROM clean ANTI JOIN redelivered USING (file_year)
