WITH tested AS (
    SELECT row_no, sr_no, list_transform(list_filter([
        CASE WHEN required AND text IS NULL THEN 'required value missing' WHEN required AND text = '' THEN 'required value empty' END,
        CASE WHEN text <> '' AND wants_integer AND NOT regexp_full_match(text, '-?[0-9]+') THEN 'integer expected' END,
        CASE WHEN text <> '' AND wants_decimal AND NOT regexp_full_match(replace(text, ',', ''), '-?[0-9]+(\.[0-9]+)?')
            THEN 'decimal expected' END,
        CASE WHEN text <> '' AND NOT regexp_matches(text, start_pattern) THEN 'regex mismatch' END
    ], lambda e: e IS NOT NULL), lambda e: parameter || ': ' || e) AS own
    FROM {{attribute_cells}}
)
SELECT row_no, len(errors) = 0 AS is_valid, CAST(len(errors) AS INT) AS error_count, coalesce(array_to_string(errors[:50], '; '), '') AS message
FROM (SELECT row_no, flatten(list(own ORDER BY sr_no)) AS errors FROM tested GROUP BY 1)
