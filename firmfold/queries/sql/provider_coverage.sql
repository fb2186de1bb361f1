SELECT due.company_name, due.provider, path,
    CASE WHEN file_id IS NULL THEN 'absent' WHEN NOT readable THEN 'unreadable'
        WHEN p.company_name <> {{trimmed due.company_name}} THEN 'other_company'
        WHEN json_type(document, '$.error') <> 'NULL' THEN 'failed' WHEN len(elements) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM (SELECT *, 'provider_json/' || {{file_name company_name || '__' || provider}} AS path FROM {{calls_due}}) due
LEFT JOIN (FROM {{payloads}} WHERE is_current) p USING (path)
