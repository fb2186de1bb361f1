-- The attribute sheet with its number, flags and usable pattern.
SELECT * REPLACE (CAST(sr_no AS BIGINT) AS sr_no),
    contains(lower(nullability), 'not null') AS required,
    contains(upper(data_type), 'INTEGER') AS wants_integer,
    contains(upper(data_type), 'DECIMAL') AS wants_decimal,
    trim({{trimmed regex_pattern}}, '`') AS bare_pattern,
    CASE WHEN bare_pattern NOT IN ('', '[]', 'N/A') AND {{well_formed bare_pattern}}
        THEN '^(?:' || {{unicode_pattern bare_pattern}} || ')' END AS start_pattern
FROM attribute_specs
