SELECT company_name, sr_no,
    CASE WHEN NOT {{missing e.value}} THEN {{trimmed e.value}} END AS old_value,
    CASE WHEN NOT {{missing g.value}} THEN {{trimmed g.value}} END AS new_value,
    CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'lost' ELSE 'changed' END AS change
FROM {{golden_record}} g LEFT JOIN {{last_exported}} e USING (company_name, sr_no)
WHERE company_name IN (SELECT company_name FROM {{named_export}}) AND old_value IS DISTINCT FROM new_value
