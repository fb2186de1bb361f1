SELECT run_id, company_name, provider, count(*) AS row_count,
    '| ID | Category | A/C | Parameter | Research Output / Data | Source |' || chr(10)
    || '| --- | --- | --- | --- | --- | --- |' || chr(10)
    || string_agg('| ' || array_to_string(list_transform([id, category, ac, parameter, value, source],
        lambda cell: {{trimmed replace(coalesce(cell, ''), chr(10), ' ')}}), ' | ') || ' |', chr(10) ORDER BY row_id) AS markdown
FROM candidate_rows GROUP BY 1, 2, 3
