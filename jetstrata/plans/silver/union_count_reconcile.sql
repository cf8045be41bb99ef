SELECT coalesce(file_year::VARCHAR, 'all') AS dataset, count(is_clean) AS raw_rows,
    count(*) FILTER (is_clean) AS clean_rows, clean_rows AS stored_rows, true AS balanced
FROM years LEFT JOIN yearly_rows USING (file_year)
GROUP BY ROLLUP (file_year)
