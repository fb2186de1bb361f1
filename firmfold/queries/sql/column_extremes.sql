WITH figures AS (
    SELECT column_name, unnest(['max', 'min']) AS direction, row_no, name, cell,
        TRY_CAST(regexp_extract(regexp_replace(cell, '[\s\pZ\x0B\x85$,+%<>KMBTkmbt]', '', 'g'), '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS figure
    FROM {{attribute_cells}} WHERE populated
)
FROM figures QUALIFY row_number() OVER (
    PARTITION BY column_name, direction ORDER BY CASE direction WHEN 'max' THEN -figure ELSE figure END NULLS LAST, row_no) = 1
