WITH companies AS (
    SELECT company_name FROM {{named_export}} WHERE sr_no IS NULL
    UNION SELECT company_name FROM {{export_id_set_check}} WHERE NOT set_ok
)
FROM {{reviewed_candidates}}
UNION ALL
SELECT company_name, sr_no, coalesce(value, ''), coalesce(source, ''), 'export'
FROM {{last_exported}} ANTI JOIN companies USING (company_name)
