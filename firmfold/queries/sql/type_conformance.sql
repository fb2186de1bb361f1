WITH typed AS (
    SELECT column_name, row_no, CASE WHEN wants_integer THEN 'integer' WHEN wants_decimal THEN 'decimal' ELSE 'text' END AS declared,
        CASE WHEN regexp_full_match(text, '-?[0-9]+') THEN 'integer' WHEN regexp_full_match(text, '-?[0-9]+\.[0-9]+') THEN 'decimal'
            WHEN populated THEN 'text' END AS kind,
        CASE declared WHEN 'decimal' THEN kind = 'text' ELSE kind <> declared END AS violates
    FROM {{attribute_cells}}
)
SELECT column_name, declared, count(*) FILTER (kind = 'integer') AS integer_cells, count(*) FILTER (kind = 'decimal') AS decimal_cells,
    count(*) FILTER (kind = 'text') AS text_cells, count(*) FILTER (violates) AS violations, min(row_no) FILTER (violates) AS first_violation
FROM typed GROUP BY 1, 2
