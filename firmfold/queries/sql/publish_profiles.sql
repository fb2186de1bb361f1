WITH cells AS (
    SELECT g.*, column_name,
        CASE WHEN column_name = 'name' AND {{blank value}} THEN {{trimmed company_name}} ELSE {{trimmed value}} END AS cell
    FROM {{golden_record}} g JOIN {{attributes}} USING (sr_no)
)
SELECT company_id, company_name, any_value(cell) FILTER (column_name = 'name') AS source_company_name,
    any_value(latest) AS generated_at, coalesce(any_value(stored), 0) AS payload_rows,
    CAST(json_object('company_name', company_name, 'rows', list({{file_row CAST(sr_no AS VARCHAR)}} ORDER BY sr_no)) AS VARCHAR) AS raw_payload,
    '{"company_id":' || company_id || ',' || string_agg(to_json(column_name) || ':' || to_json(cell), ',' ORDER BY sr_no) || '}' AS ready_record
FROM cells JOIN {{company_ids candidate_rows}} USING (company_name)
JOIN (SELECT company_name, max(generated_at) AS latest FROM candidate_rows GROUP BY 1) USING (company_name)
LEFT JOIN (SELECT company_name, count(DISTINCT provider) AS stored FROM {{payloads}} WHERE is_current AND readable GROUP BY 1)
    USING (company_name)
GROUP BY 1, 2
