WITH records AS (
    SELECT fields,
        [if(regexp_full_match(field, '[+-]?[0-9]+'), field, NULL) FOR field IN fields] AS wholes,
        [
            if(regexp_full_match(field, '[-+.eE0-9]+') AND isfinite(TRY_CAST(field AS DOUBLE)),
                TRY_CAST(field AS DOUBLE), NULL)
            FOR field IN fields
        ] AS decimals
    FROM airport_records
    WHERE line_id > (SELECT min(line_id) FROM airport_records)
)
SELECT TRY_CAST(wholes[1] AS BIGINT) AS _c0, fields[2] AS _c1, fields[3] AS _c2, fields[4] AS _c3,
    fields[5] AS _c4, fields[6] AS _c5, decimals[7] AS _c6, decimals[8] AS _c7,
    TRY_CAST(wholes[9] AS INTEGER) AS _c8, decimals[10] AS _c9, fields[11] AS _c10,
    fields[12] AS _c11
FROM records
