WITH texts AS (
    SELECT DISTINCT review_id, company_name, {{trimmed body}} AS given,
        CASE WHEN starts_with(given, '```') THEN {{trimmed regexp_replace(trim(given, '`'), 'json', '')}} ELSE given END AS text
    FROM review_responses
), listed AS (
    SELECT review_id, company_name, json_extract(TRY_CAST(text AS JSON), '$.rows[*]') AS elements FROM texts
)
SELECT review_id, CAST(row_pos AS INT) AS row_pos, company_name, sr_no, element ->> 'Category' AS category,
    element ->> '$."A/C"' AS ac, element ->> 'Parameter' AS parameter,
    element ->> '$."Research Output / Data"' AS value, element ->> 'Source' AS source
FROM (SELECT review_id, company_name, unnest(elements) AS element, generate_subscripts(elements, 1) AS row_pos FROM listed)
JOIN {{attributes}} ON sr_no = {{id_number json_extract_string(element, '$.ID')}}
