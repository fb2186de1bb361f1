WITH stored AS MATERIALIZED {{upsert_provider_payloads}},
records AS MATERIALIZED (SELECT *, {{trimmed company_name}} AS company FROM {{refresh_published_profiles}}),
elements AS (
    SELECT company_name AS company, element ->> 'ID' AS id, element ->> '$."Research Output / Data"' AS value
    FROM (SELECT company_name, unnest(json_extract(payload, '$.rows[*]')) AS element FROM stored)
), offers AS (
    SELECT company, {{id_number id}} AS sr_no, list({{trimmed value}}) AS offered FROM elements WHERE NOT {{missing value}} GROUP BY 1, 2
), cells AS (
    SELECT company_id, company_name, company, unnest(attribute_values) AS cell,
        unnest((SELECT list(sr_no ORDER BY sr_no) FROM {{attributes}})) AS sr_no
    FROM records
), judged AS (
    SELECT *, CASE WHEN {{missing cell}} THEN CASE WHEN offered IS NULL THEN 'unfilled' ELSE 'fillable' END
        WHEN offered IS NULL THEN 'unsourced' WHEN list_contains(offered, cell) THEN 'backed' ELSE 'contradicted' END AS verdict
    FROM cells LEFT JOIN offers USING (company, sr_no)
)
SELECT company_id, company_name,
    (SELECT coalesce(list(provider ORDER BY provider), []) FROM stored WHERE stored.company_name = company) AS providers,
    count(*) FILTER (verdict = 'backed') AS backed, count(*) FILTER (verdict = 'contradicted') AS contradicted,
    count(*) FILTER (verdict = 'unsourced') AS unsourced, count(*) FILTER (verdict = 'fillable') AS fillable,
    count(*) FILTER (verdict = 'unfilled') AS unfilled
FROM judged GROUP BY company_id, company_name, company
