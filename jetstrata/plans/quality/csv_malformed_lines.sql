SELECT line_id, file_name, line_text,
    CASE
        WHEN is_blank THEN 'blank'
        WHEN line_text = header_line THEN 'header'
        WHEN len(fields) < len(names) THEN 'short'
        WHEN len(fields) > len(names) THEN 'long'
    END AS problem,
    if(is_blank, 0, len(fields))::INTEGER AS field_count, len(names)::INTEGER AS expected_count
FROM split_lines JOIN headers USING (file_name)
WHERE kind = 'flight' AND problem IS NOT NULL
