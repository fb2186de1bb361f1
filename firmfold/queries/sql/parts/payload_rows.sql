-- The rows of the current, readable payload files.
SELECT path, CAST(row_pos AS INT) AS row_pos, company_name, provider, generated_at, element ->> 'ID' AS id,
    element ->> 'Category' AS category, element ->> '$."A/C"' AS ac, element ->> 'Parameter' AS parameter,
    element ->> '$."Research Output / Data"' AS value, element ->> 'Source' AS source
FROM (
    SELECT path, company_name, provider, generated_at, unnest(elements) AS element, generate_subscripts(elements, 1) AS row_pos
    FROM {{payloads}} WHERE is_current AND readable
)
