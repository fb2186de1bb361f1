SELECT row_id, run_id, company_name, provider, sr_no, coalesce(category, '') AS category,
    CASE lower({{trimmed ac}}) WHEN 'atomic' THEN 'Atomic' ELSE 'Composite' END AS ac,
    {{trimmed parameter}} AS parameter, text AS value, {{trimmed source}} AS source
FROM {{accepted_rows}}
